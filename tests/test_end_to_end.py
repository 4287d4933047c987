"""Test end-to-end pipelines against stage-by-stage execution, including restart behaviour."""

from collections import Counter

import pytest

from splitline.plans import end_to_end, imputation_sql, publishing_sql
from splitline.sources import schemas
from tests.support.chains import (
    assemble_and_clean,
    get_latest_page_records,
    get_latest_scrapes,
)
from tests.support.compare import assert_same_rows, read_table, to_records, run_sql


def rows_per_edition(rows):
    return Counter(row["edition_id"] for row in to_records(rows))


def stop(*arguments):
    raise InterruptedError


def test_pages_to_clean_runners_skips_scraping_on_restart(
    spark, sample_dir, make_tables, out, monkeypatch
):
    results, splits = (rows.values() for rows in get_latest_page_records(sample_dir))
    _, clean = assemble_and_clean(
        make_tables, read_table(sample_dir, "editions"), results, splits
    )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "write_clean_runners", stop)
        end_to_end.pages_to_clean_runners(spark, sample_dir, out)
    monkeypatch.setattr(end_to_end, "write_result_feed", stop)
    monkeypatch.setattr(end_to_end, "write_split_feed", stop)
    resumed_df = end_to_end.pages_to_clean_runners(spark, sample_dir, out)
    assert len(clean) > 0
    assert_same_rows(resumed_df, clean.drop_columns(["row_id", "race", "race_year"]))


def test_interrupted_study_rebuild_resumes_and_reconciles_row_counts(
    spark, sample_dir, make_tables, out, monkeypatch
):
    editions = read_table(sample_dir, "editions")
    weather = read_table(sample_dir, "race_weather")
    results, splits = (
        get_latest_scrapes(read_table(sample_dir, name)).values()
        for name in ("result_rows", "split_rows")
    )
    raw, clean = assemble_and_clean(make_tables, editions, results, splits)
    typed_dir = make_tables(editions=editions, typed_runners=to_records(clean))
    expected_knn = run_sql(imputation_sql.COMPLETED_BY_KNN, typed_dir)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "publish", stop)
        end_to_end.rebuild_study_from_feeds(spark, sample_dir, out)
    monkeypatch.setattr(end_to_end, "write_completed", stop)
    summaries = to_records(end_to_end.rebuild_study_from_feeds(spark, sample_dir, out))

    completed_df = spark.read.parquet(f"{out}/completed")
    knn_df = completed_df.filter("imputer = 'knn'").select(
        schemas.TYPED_RUNNERS.names[1:]
    )
    assert_same_rows(knn_df, expected_knn.drop_columns("row_id"))

    filled_dir = make_tables(
        editions=editions, race_weather=weather, filled_runners=to_records(completed_df)
    )
    status = {
        row["edition_id"]: row["status"]
        for row in to_records(run_sql(publishing_sql.PUBLICATION_STATUS, filled_dir))
    }
    n_raw, n_clean, n_knn = map(rows_per_edition, (raw, clean, expected_knn))
    n_rejected, n_invalid, n_extended = (
        rows_per_edition(spark.read.parquet(f"{out}/{name}"))
        for name in ("quarantine/clean", "quarantine/complete_iter", "extended")
    )
    assert len(summaries) == len(editions)
    for summary in summaries:
        key = summary["edition_id"]
        assert summary["n_assembled"] == n_raw[key] == n_clean[key] + n_rejected[key]
        assert (
            summary["n_clean"] == n_clean[key] == summary["iter_rows"] + n_invalid[key]
        )
        assert (summary["knn_rows"], summary["status"]) == (
            n_knn[key],
            status.get(key, "unpaired"),
        )
        assert n_extended[key] == (summary["knn_rows"] + summary["iter_rows"]) * (
            summary["status"] == "published"
        )
    assert spark.read.parquet(f"{out}/edition_checks").count() == len(n_clean)
    assert spark.read.parquet(f"{out}/quarantine/raw").count() == len(results) + len(
        splits
    ) - 2 * len(raw)
