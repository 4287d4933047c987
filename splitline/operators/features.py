"""Enrich runners with additional features: race-day weather, runner type and dropout shares per split."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, min_by, struct, when

from splitline.course import FINISH, IMPUTERS, WEATHER_COLUMNS
from splitline.functions.categories import runner_type
from splitline.functions.conditions import (
    any_of,
    first_matching_label,
    count_nulls_per_row,
)
from splitline.operators.dropouts import compute_dnf_shares_wide
from splitline.operators.hints import broadcast_if_small
from splitline.sources import schemas

PUBLISHED = "published"
UNPAIRED = "unpaired"


def edition_weather(weather: DataFrame, editions: DataFrame) -> DataFrame:
    """Return the six weather values per ``edition_id``, deduplicated by keeping the lowest ``weather_id``."""
    joined_df = editions.select("edition_id", "race", "race_year").join(
        weather, ["race", "race_year"]
    )
    deduped_df = joined_df.groupBy("edition_id").agg(
        min_by(struct(*WEATHER_COLUMNS), "weather_id").alias("line")
    )
    return deduped_df.select("edition_id", "line.*")


def extend(imputed_df: DataFrame, weather: DataFrame) -> DataFrame:
    """Add the features to imputed runners. Editions missing from `edition_weather` are dropped.

    Weather and dropout shares are first combined into one row per edition and imputer, so the
    runners are joined only once and need no shuffle when that lookup table is broadcast.
    """
    edition_features = compute_dnf_shares_wide(
        imputed_df, ["edition_id", "imputer"]
    ).join(weather, "edition_id")
    return (
        imputed_df.join(broadcast_if_small(edition_features), ["edition_id", "imputer"])
        .withColumn("runner_type", runner_type(col(FINISH.time)))
        .selectExpr(*schemas.EXTENDED_RUNNERS.names)
    )


def publication_status(imputed_df: DataFrame, weather: DataFrame) -> DataFrame:
    """Report whether each edition's two extended datasets can be published, with their row and null counts.

    Only runner and weather columns can be null, so the check does not need to build the extended datasets.
    """
    runner_nulls = imputed_df.withColumn(
        "nulls", count_nulls_per_row(schemas.FILLED_RUNNERS.names)
    )
    editions = runner_nulls.groupBy("edition_id").agg(
        *(expr(f"count_if(imputer = '{name}') AS {name}_rows") for name in IMPUTERS),
        *(
            expr(f"sum(nulls) FILTER (WHERE imputer = '{name}') AS {name}_nulls")
            for name in IMPUTERS
        ),
    )
    weather_nulls = weather.select(
        "edition_id", count_nulls_per_row(WEATHER_COLUMNS).alias("weather_nulls")
    )
    is_unpaired = any_of(col(f"{name}_rows") == 0 for name in IMPUTERS)
    null_counts = {
        f"{name}_nulls": when(
            ~is_unpaired, expr(f"{name}_nulls + {name}_rows * weather_nulls")
        )
        for name in IMPUTERS
    }
    failure_conditions = {
        UNPAIRED: is_unpaired,
        "no_weather": isnull("weather_nulls"),
        "has_nulls": any_of(col(name) > 0 for name in null_counts),
    }
    return (
        editions.join(weather_nulls, "edition_id", "left")
        .withColumns(null_counts)
        .select(
            "edition_id",
            first_matching_label(failure_conditions, PUBLISHED).alias("status"),
            *editions.columns[1:],
        )
    )
