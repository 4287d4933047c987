"""Test the imputers against brute-force NumPy references that compare all pairs and refit on all rows."""

from pathlib import Path
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from splitline.course import PACE_COLUMNS, SPLIT_COLUMNS
from splitline.errors import DataQualityError
from splitline.operators.imputation import neighbours
from splitline.operators.imputation.encoding import decode, fit_editions
from splitline.operators.imputation.neighbours import nearest_donor_fills
from splitline.plans import imputation
from splitline.sources.tables import RaceTables
from tests.support import numeric
from tests.support.builders import ALDMERE, CORVIK, ESKERLYN, make_typed_runner
from tests.support.compare import assert_same_rows, read_table, to_records


@pytest.fixture(scope="module")
def awkward_runners():
    """Build a large edition with one-third identical rows, many ties, all missingness patterns and a mostly null split."""
    rng = np.random.default_rng(3)
    runners = []
    for row_id in rng.permutation(1500).tolist():
        paces = (
            (rng.normal(330, 50) + rng.normal(0, 6, 10))
            .round(-1)
            .astype(int)
            .astype(object)
        )
        paces[rng.integers(0, 40) :] = None
        paces[rng.random(10) < 0.02] = None
        paces[3] = paces[3] if row_id % 200 == 1 else None
        categories = {
            "gender": rng.choice(["M", "W", "X"], p=[0.6, 0.39, 0.01]),
            "age_cat": rng.choice(["a", "b"]),
        }
        random_runner = make_typed_runner(
            row_id, **categories, **dict(zip(PACE_COLUMNS, paces))
        )
        runners.append(
            make_typed_runner(row_id, splits_run=3)
            if row_id % 3 == 0
            else random_runner
        )
    runners += [
        make_typed_runner(2000, k_5_pace=2_000_000_000, k_10_pace=None),
        make_typed_runner(2001, k_15_pace=-40),
    ]
    runners += [make_typed_runner(2002, splits_run=0, edition_id=ESKERLYN)]
    return runners + [
        make_typed_runner(2003 + i, 300 + i, i, edition_id=CORVIK) for i in range(4)
    ]


def search(spark, data_dir, **options):
    runners_df = RaceTables(spark, data_dir).read("typed_runners")
    return nearest_donor_fills(runners_df, fit_editions(runners_df), **options).drop(
        "edition_id"
    )


@pytest.mark.parametrize(("block_rows", "neighbours"), [(1024, 5), (100, 2), (8, 5)])
def test_block_search_matches_brute_force_knn(
    spark, make_tables, awkward_runners, block_rows, neighbours
):
    fills_df = search(
        spark,
        make_tables(typed_runners=awkward_runners),
        block_rows=block_rows,
        neighbours=neighbours,
    )
    assert_same_rows(fills_df, numeric.neighbour_fills(awkward_runners, neighbours))


def approx_neighbour_precision(fills, runners):
    """Return the fraction of donors within 1.5 times the squared distance of the farthest exact neighbour."""
    fills_by_cell = {(fill["row_id"], fill["split_no"] - 1): fill for fill in fills}
    within_tolerance = []
    assert len(fills_by_cell) == len(fills)
    for edition in numeric.iter_edition_matrices(runners):
        for row in np.flatnonzero(~edition.stored.all(axis=1)):
            distances = edition.distances(row)
            for split in edition.splits[~edition.stored[row, edition.splits]]:
                fill, exact = (
                    fills_by_cell.pop((edition.ids[row], split)),
                    np.sort(distances[edition.stored[:, split]])[:5],
                )
                donors = np.searchsorted(edition.ids, fill["donor_ids"])
                assert len(set(donors)) == len(exact) == fill["n_donors"]
                assert fill["pace"] == edition.paces[donors, split].mean()
                within_tolerance += list(distances[donors] <= 1.5 * exact[-1] + 1e-9)
    assert not fills_by_cell
    return np.mean(within_tolerance)


def test_approximate_search_imputes_all_missing_paces_in_edge_case_data(
    spark, make_tables, awkward_runners
):
    fills = to_records(
        search(
            spark,
            make_tables(typed_runners=awkward_runners),
            block_rows=32,
            exact=False,
        )
    )
    assert approx_neighbour_precision(fills, awkward_runners) >= 0.9


def test_large_edition_meets_precision_target_without_affecting_other_editions(
    spark, large_dir, make_tables
):
    sample = [
        row for row in read_table(large_dir, "typed_runners") if row["edition_id"] <= 10
    ]
    small = numeric.resample_runners(sample, 4000, edition_id=1)
    large = numeric.resample_runners(sample, 20_000, edition_id=2)
    small_fills, all_fills = (
        to_records(imputation.approx_knn_impute(spark, make_tables(typed_runners=rows)))
        for rows in (small, small + large)
    )
    small_ids = {row["row_id"] for row in small}
    assert_same_rows(
        [fill for fill in all_fills if fill["row_id"] in small_ids], small_fills
    )
    assert (
        approx_neighbour_precision(
            [fill for fill in all_fills if fill["row_id"] not in small_ids], large
        )
        >= 0.95
    )


def test_search_visits_few_blocks_per_row_in_multi_block_edition(
    spark, large_dir, make_tables
):
    sample = [
        row for row in read_table(large_dir, "typed_runners") if row["edition_id"] <= 10
    ]
    runners = numeric.resample_runners(sample, 8000, edition_id=1)
    data_dir = make_tables(typed_runners=runners)
    with patch.object(neighbours, "_visit", wraps=neighbours._visit) as visit_spy:
        exact = to_records(search(spark, data_dir, block_rows=256))
    assert_same_rows(exact, numeric.neighbour_fills(runners))
    assert sum(call.args[0].count() for call in visit_spy.call_args_list) < 4 * len(
        {fill["row_id"] for fill in exact}
    )
    assert (
        approx_neighbour_precision(
            to_records(search(spark, data_dir, block_rows=256, exact=False)), runners
        )
        >= 0.95
    )


def test_approximate_search_is_exact_for_small_editions(spark, tiny_dir):
    expected = numeric.neighbour_fills(read_table(tiny_dir, "typed_runners"))
    assert_same_rows(imputation.approx_knn_impute(spark, tiny_dir), expected)


def test_chained_regression_matches_full_refit(
    spark, damaged_dir, make_tables, awkward_runners
):
    for data_dir in (
        damaged_dir,
        make_tables(
            typed_runners=[row for row in awkward_runners if row["row_id"] != 2000]
        ),
    ):
        expected = numeric.chained_fills(read_table(data_dir, "typed_runners"))
        assert_same_rows(
            imputation.iterative_impute_paces(spark, data_dir), expected, tolerance=1e-7
        )


def test_bayesian_imputation_matches_evidence_maximisation_reference(
    spark, sample_dir, make_tables, awkward_runners
):
    sample = [
        row
        for row in read_table(sample_dir, "typed_runners")
        if 10 <= row["edition_id"] < 20
    ]
    runners = sample + [row for row in awkward_runners if row["row_id"] != 2000]
    expected = list(
        numeric.chained_fills(runners, choose_penalty=numeric.most_evident_penalty)
    )
    assert_same_rows(
        imputation.bayesian_impute_paces(spark, make_tables(typed_runners=runners)),
        expected,
        1e-5,
    )
    assert (
        max(
            abs(a["pace"] - b["pace"])
            for a, b in zip(expected, numeric.chained_fills(runners))
        )
        > 1
    )


def test_holdout_errors(spark, damaged_dir):
    runners, ground_truth = read_table(damaged_dir, "typed_runners"), {}
    for row in runners:
        if row["k_5_time"] in range(0, 86400, 20) and None not in [
            row[name] for name in PACE_COLUMNS[5:]
        ]:
            ground_truth |= {
                (row["row_id"], split_no): row[name]
                for split_no, name in enumerate(PACE_COLUMNS[5:], 6)
            }
            row |= dict.fromkeys(PACE_COLUMNS[5:])
    methods = {
        "median": numeric.median_fills,
        "knn": numeric.neighbour_fills,
        "iter": numeric.chained_fills,
    }
    errors = pd.DataFrame(
        {
            "method": method,
            "split_no": fill["split_no"],
            "error": abs(fill["pace"] - ground_truth[key]),
        }
        for method, impute in methods.items()
        for fill in impute(runners)
        if (key := (fill["row_id"], fill["split_no"])) in ground_truth
    )
    expected = errors.groupby(["method", "split_no"], as_index=False)["error"].agg(
        n_cells="size", mae="mean", rmse=lambda error: np.sqrt(np.mean(error**2))
    )
    assert_same_rows(
        imputation.imputation_holdout_error(spark, damaged_dir),
        expected.to_dict("records"),
        1e-7,
    )


def test_decoding_with_saved_encoding_restores_input(spark, damaged_dir, out):
    encoded_df = imputation.prepare_for_imputation(spark, damaged_dir, out)
    decoded_df = decode(encoded_df, spark.read.parquet(f"{out}/edition_encoding"))
    assert_same_rows(
        decoded_df,
        RaceTables(spark, damaged_dir).read("typed_runners").to(decoded_df.schema),
    )


def test_times_are_derived_from_unrounded_paces(spark, make_tables, out):
    incomplete = make_typed_runner(
        4, 400, edition_id=CORVIK, k_half_pace=None, k_half_speed=None
    )
    runners = [
        make_typed_runner(1, 300),
        make_typed_runner(2, 301),
        make_typed_runner(3, 320, splits_run=7),
        incomplete,
    ]
    data_dir = make_tables(typed_runners=runners)
    rows = {
        row.row_id: row
        for row in imputation.complete_splits(spark, data_dir, out).collect()
    }
    assert (rows[3].k_35_pace, rows[3].k_35_time, rows[3].k_40_time) == (
        300,
        11102,
        12605,
    )
    assert (rows[3].k_35_speed, rows[3].race_state) == (3600 / 300.5, "Started")
    assert (rows[4].k_half_time, rows[4].k_half_pace) == (
        incomplete["k_half_time"],
        None,
    )
    assert (
        sum(
            row.n_nulls_left
            for row in spark.read.json(f"{out}/reports/complete_median").collect()
        )
        == 2
    )
    with pytest.raises(DataQualityError, match="2 cells"):
        imputation.complete_splits(spark, data_dir, strict=True)


def test_iterative_completion_preserves_observed_values_and_imputes_nulls(
    spark, sample_dir
):
    runners_by_id = {
        row["row_id"]: row
        for row in read_table(sample_dir, "typed_runners")
        if row["edition_id"] <= 10
    }
    fills = {
        (fill["row_id"], PACE_COLUMNS[fill["split_no"] - 1]): round(fill["pace"])
        for fill in numeric.chained_fills(list(runners_by_id.values()))
    }
    completed = to_records(
        imputation.complete_runners_iterative(spark, sample_dir, races=["aldmere"])
    )
    assert len(completed) > 0.9 * len(runners_by_id)
    for row in completed:
        original = runners_by_id[row["row_id"]]
        assert all(
            row[name] == value for name, value in original.items() if value is not None
        )
        assert all(
            row[name] == fills[row["row_id"], name]
            for name in PACE_COLUMNS
            if original[name] is None
        )
    assert any(
        row["race_state"] == "Started" and all(row[name] for name in SPLIT_COLUMNS)
        for row in completed
    )


def test_restart_skips_written_editions_with_unchanged_input(spark, make_tables, out):
    def run_and_get_ids(runners, **options):
        completed_df = imputation.complete_runners_iterative(
            spark, make_tables(typed_runners=runners), out, **options
        )
        return sorted(row.row_id for row in completed_df.collect())

    def list_aldmere_files():
        return sorted(Path(out, "completed", "race=aldmere").rglob("*.parquet"))

    changed = [
        make_typed_runner(11, edition_id=ALDMERE),
        make_typed_runner(12, edition_id=CORVIK),
    ]
    assert run_and_get_ids([make_typed_runner(1)], races=["aldmere"]) == [1]
    initial_files = list_aldmere_files()
    assert (
        run_and_get_ids([make_typed_runner(1), changed[1]]) == [1, 12]
        and list_aldmere_files() == initial_files
    )
    assert (
        run_and_get_ids(changed) == [11, 12]
        and (rewritten_files := list_aldmere_files()) != initial_files
    )
    assert (
        run_and_get_ids(changed, redo=True) == [11, 12]
        and list_aldmere_files() != rewritten_files
    )
    with pytest.raises(DataQualityError, match="invalid splits"):
        run_and_get_ids([make_typed_runner(1, k_10_time=1)], redo=True, strict=True)


def test_reports_and_strict_mode_cover_skipped_editions(spark, make_tables, out):
    data_dir = make_tables(
        typed_runners=[
            make_typed_runner(1, k_10_time=1),
            make_typed_runner(2, edition_id=CORVIK),
        ]
    )
    imputation.complete_runners_iterative(spark, data_dir, out, races=["aldmere"])
    imputation.complete_runners_iterative(spark, data_dir, out)
    report_df = spark.read.json(f"{out}/reports/complete_iter")
    assert dict(report_df.select("edition_id", "n_dropped").collect()) == {
        ALDMERE: 1,
        CORVIK: 0,
    }
    imputation.complete_runners_iterative(
        spark, data_dir, out, races=["corvik"], strict=True
    )
    with pytest.raises(DataQualityError, match="1 runners have invalid splits"):
        imputation.complete_runners_iterative(spark, data_dir, out, strict=True)
