"""Jobs that train models, save them, and score runners with them."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from splitline.course import (
    FINISH,
    FINISHED,
    INTERMEDIATE_SPLITS,
    SPLIT_BY_KEY,
    WEATHER_COLUMNS,
    get_columns_through_split,
)
from splitline.functions.categories import dropout_label
from splitline.models import matrices
from splitline.models.forecasts import (
    CATEGORY_COLUMNS,
    PENALTIES,
    DropoutModel,
    FinishTimeModel,
    ForecastModel,
)
from splitline.models.network import TrainingConfig, train_network
from splitline.operators import evaluation
from splitline.operators.features import edition_weather
from splitline.operators.folds import TRAIN, Folds
from splitline.operators.hints import broadcast_if_small
from splitline.plans.datasets import write_matrix
from splitline.session import run_concurrently
from splitline.sources.output import OutputStore
from splitline.sources.scratch import checkpoint
from splitline.sources.selection import Selection
from splitline.sources.tables import RaceTables, filter_by_editions

HALFWAY_HORIZON = SPLIT_BY_KEY["k_half"].number
EARLY_MODEL = "finish_time_at_15k"

_EARLY_HORIZON = SPLIT_BY_KEY["k_15"].number
# Validation metrics barely differ between regularisation penalties, so multi-horizon jobs use the smallest.
_UNTUNED_PENALTIES = PENALTIES[:1]


def train_dropout_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selection: Selection = Selection(),
) -> DataFrame:
    """Train a halfway dropout classifier, score every runner, and write per-fold confusion matrices and PR curves."""
    output = OutputStore(spark, output_dir)
    scores = _train_and_score_dropout(
        selection.model_rows(spark, data_dir), output, [HALFWAY_HORIZON], PENALTIES
    ).drop("horizon")
    run_concurrently(
        spark,
        [
            lambda: output.report(
                evaluation.confusion_matrix(scores, ["fold"]),
                "dropout_confusion_matrix",
            ),
            lambda: output.write(
                evaluation.precision_recall_curve(scores, ["fold"]),
                "dropout_precision_recall",
            ),
        ],
    )
    return scores.withColumn(
        "predicted", (col("score") > evaluation.DECISION_THRESHOLD).cast("int")
    )


def dropout_risk_by_horizon(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizons: Sequence[int] = (2, 4, 7),
    selection: Selection = Selection(),
) -> DataFrame:
    """Score dropout risk after 10, 20 and 30 km to measure how early dropouts can be detected."""
    output = OutputStore(spark, output_dir)
    scores = _train_and_score_dropout(
        selection.model_rows(spark, data_dir), output, horizons, _UNTUNED_PENALTIES
    )
    output.report(
        evaluation.compute_ranking_metrics(scores, ["horizon", "fold"]),
        "dropout_risk_by_horizon",
    )
    return scores


def train_finish_time_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selection: Selection = Selection(),
) -> DataFrame:
    """Train a halfway finish time model and return a prediction in seconds for every finisher."""
    output = OutputStore(spark, output_dir)
    forecasts = _train_and_score_finish_time(
        selection.model_rows(spark, data_dir), output, [HALFWAY_HORIZON], PENALTIES
    ).drop("horizon")
    output.report(
        evaluation.compute_regression_metrics(forecasts, ["fold"]), "finish_time_errors"
    )
    return forecasts


def finish_time_by_horizon(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selection: Selection = Selection(),
) -> DataFrame:
    """Predict finish time after each of the first nine splits to measure how early forecasts become reliable."""
    output = OutputStore(spark, output_dir)
    horizons = [split.number for split in INTERMEDIATE_SPLITS]
    forecasts = _train_and_score_finish_time(
        selection.model_rows(spark, data_dir), output, horizons, _UNTUNED_PENALTIES
    )
    output.report(
        evaluation.compute_regression_metrics(forecasts, ["horizon", "fold"]),
        "finish_time_by_horizon",
    )
    return forecasts


def cross_validate_by_race(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selection: Selection = Selection(),
) -> DataFrame:
    """Run leave-one-race-out cross-validation of the halfway dropout and finish time models.

    ``score`` is null if there is no other race, and ``y_pred`` is null if the other races have no finishers.
    Reports ROC AUC and mean absolute error for each held-out race.
    """
    runners = RaceTables(spark, data_dir).with_race(
        selection.model_rows(spark, data_dir)
    )
    df = _prepare_training_data(runners, [HALFWAY_HORIZON], "race")
    has_finished = col("race_state") == FINISHED
    races = sorted(race for (race,) in df.select("race").distinct().collect())

    def predict_held_out_race(
        race: str, model_class: type[ForecastModel], eligible_df: DataFrame
    ) -> Column:
        train_df = eligible_df.filter(col("race") != race).withColumn(
            "fold", lit(TRAIN)
        )
        prediction = (
            None
            if train_df.isEmpty()
            else model_class.fit(train_df, [HALFWAY_HORIZON], _UNTUNED_PENALTIES)[
                0
            ].prediction()
        )
        return when(col("race") == race, prediction)

    tasks = ((DropoutModel, df), (FinishTimeModel, df.filter(has_finished)))
    race_predictions = run_concurrently(
        spark,
        [
            partial(predict_held_out_race, race, *task)
            for race in races
            for task in tasks
        ],
    )
    score, y_pred = (
        coalesce(*race_predictions[i :: len(tasks)], lit(None).cast("double"))
        for i in range(len(tasks))
    )
    columns = {
        "label": dropout_label(),
        "score": score,
        "y_true": when(has_finished, col(FINISH.time)),
    }
    scored_df = checkpoint(
        df.withColumns(columns | {"y_pred": y_pred}).select(
            "row_id", "race", *columns, "y_pred"
        )
    )

    auc_df = evaluation.compute_ranking_metrics(
        scored_df.dropna(subset="score"), ["race"]
    ).select("race", "n_rows", "roc_area")
    mae_df = evaluation.compute_regression_metrics(
        scored_df.dropna(subset=["y_true", "y_pred"]), ["race"]
    ).select("race", "mae")
    OutputStore(spark, output_dir).report(
        auc_df.join(mae_df, "race", "left"), "held_out_races"
    )
    return scored_df


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = EARLY_MODEL,
    last_training_year: int = 2021,
    selection: Selection = Selection(),
) -> DataFrame:
    """Train a 15 km finish time model on past years, save it, and use it to forecast later editions."""
    tables = RaceTables(spark, data_dir)
    output = OutputStore(spark, output_dir)
    training_editions = [
        edition
        for edition in tables.selected
        if edition.race_year <= last_training_year
    ]
    finishers = (
        filter_by_editions(
            selection.of_one_imputer().completed(spark, data_dir), training_editions
        )
        .filter(col("race_state") == FINISHED)
        .dropna(
            subset=[
                *CATEGORY_COLUMNS,
                *get_columns_through_split(_EARLY_HORIZON),
                FINISH.time,
            ]
        )
        .withColumn("fold", lit(TRAIN))
    )
    [model] = FinishTimeModel.fit(
        finishers, [_EARLY_HORIZON], _UNTUNED_PENALTIES, uses_weather=False
    )
    output.models.save(name, model)
    return forecast_finish_times(
        spark, data_dir, output.folder, name, first_year=last_training_year + 1
    )


def forecast_finish_times(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    name: str = EARLY_MODEL,
    first_year: int = 2022,
) -> DataFrame:
    """Forecast finish times with a model saved in the output folder, without refitting, and write them per edition."""
    tables = RaceTables(spark, data_dir)
    output = OutputStore(spark, output_dir)
    model = output.models.load(name, FinishTimeModel)
    if model is None:
        raise FileNotFoundError(f"there is no model {name!r} in {output.folder}")
    editions = [
        edition for edition in tables.selected if edition.race_year >= first_year
    ]
    runners = filter_by_editions(tables.read("typed_runners"), editions)
    if model.inputs.uses_weather:
        weather = broadcast_if_small(edition_weather(tables.weather, tables.editions))
        runners = runners.join(weather, "edition_id", "left")
    forecasts = runners.select(
        "row_id",
        "edition_id",
        model.inputs.are_present().alias("scored"),
        col(FINISH.time).alias("y_true"),
        model.prediction().alias("y_pred"),
    )
    output.write_editions(tables.with_race(forecasts), "finish_forecasts", editions)
    return output.read_editions("finish_forecasts", forecasts.schema, editions).select(
        *forecasts.columns
    )


def train_network_with_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = TrainingConfig.epochs,
    selection: Selection = Selection(),
) -> DataFrame:
    """Train a neural network on each feature matrix and return per-epoch training and validation metrics.

    Writes the matrices, the training history, and each task's best network and its predictions.
    """
    runners = selection.model_rows(spark, data_dir)
    output = OutputStore(spark, output_dir)

    def train(
        task: str,
        build_matrix: Callable[[DataFrame], matrices.FeatureMatrix],
        target_column: str,
    ) -> list[tuple]:
        matrix = write_matrix(build_matrix(runners), task, output)
        network, history = train_network(
            matrix,
            target_column,
            task == "classification",
            TrainingConfig(epochs=epochs),
        )
        if network:
            output.models.save(f"{task}_network", network)
            output.write(network.predict(matrix), f"{task}/predictions")
        return [(task, *metric_row) for metric_row in history]

    classification_history, regression_history = run_concurrently(
        spark,
        [
            partial(train, "classification", matrices.classification_matrix, "label"),
            partial(train, "regression", matrices.regression_matrix, "target"),
        ],
    )
    schema = "task string, epoch int, fold string, metric string, value double"
    history = spark.createDataFrame(classification_history + regression_history, schema)
    output.write(history.repartition(1), "training_history")
    return output.read("training_history", history.schema)


def _train_and_score_dropout(
    runners: DataFrame,
    output: OutputStore,
    horizons: Sequence[int],
    penalties: Sequence[float],
) -> DataFrame:
    labelled_df = _prepare_training_data(runners, horizons).withColumn(
        "label", dropout_label()
    )
    df = Folds().assign(labelled_df, stratify_by="label")
    scored_df = _save_and_score(
        DropoutModel.fit(df, horizons, penalties), "dropout", df, output
    )
    return checkpoint(
        scored_df.selectExpr(
            "row_id", "horizon", "fold", "label", "prediction AS score"
        )
    )


def _train_and_score_finish_time(
    runners: DataFrame,
    output: OutputStore,
    horizons: Sequence[int],
    penalties: Sequence[float],
) -> DataFrame:
    df = Folds().assign(
        _prepare_training_data(runners.filter(col("race_state") == FINISHED), horizons)
    )
    scored_df = _save_and_score(
        FinishTimeModel.fit(df, horizons, penalties), "finish_time", df, output
    )
    return checkpoint(
        scored_df.selectExpr(
            "row_id", "horizon", "fold", f"{FINISH.time} y_true", "prediction y_pred"
        )
    )


def _prepare_training_data(
    df: DataFrame, horizons: Sequence[int], *extra_columns: str
) -> DataFrame:
    """Select the training columns and checkpoint the result, since fitting makes many passes over the data."""
    feature_columns = (
        *CATEGORY_COLUMNS,
        *WEATHER_COLUMNS,
        *get_columns_through_split(max(horizons)),
    )
    return checkpoint(
        df.selectExpr(
            "row_id", "race_state", FINISH.time, *feature_columns, *extra_columns
        )
    )


def _save_and_score(
    models: Sequence[ForecastModel], name: str, df: DataFrame, output: OutputStore
) -> DataFrame:
    """Save each model and return one row per input row and model, with ``horizon`` and ``prediction`` columns."""
    predictions = []
    for model in models:
        horizon = model.inputs.horizon
        output.models.save(f"{name}_after_split_{horizon}", model)
        predictions.append(
            struct(
                lit(horizon).alias("horizon"), model.prediction().alias("prediction")
            )
        )
    return df.select("*", inline(array(*predictions)))
