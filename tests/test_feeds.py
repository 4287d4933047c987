"""Test feed parsing, export and incremental table updates. The malformed files are synthetic."""

import csv
import re
from pathlib import Path

import pytest

from splitline.plans import feeds
from splitline.sources.files import Journal
from tests.support.builders import ALDMERE, CORVIK, timestamp_at, make_feed_row
from tests.support.compare import assert_same_rows, read_table, to_records

FIELDS = ("idp", "run_no", "age_cat", "gender", "half", "finish")


def make_result_file(file_id, text, path="a.csv", hours=0, edition_id=ALDMERE):
    return {
        "file_id": file_id,
        "edition_id": edition_id,
        "file_path": path,
        "written_at": timestamp_at(hours),
        "csv_text": text,
    }


def parse_valid_records(file):
    header, *lines = re.split("\r?\n", file["csv_text"].removeprefix("\N{BOM}"))
    columns = next(csv.reader([header]))
    for line in lines:
        values = next(csv.reader([line]))
        record = dict(zip(columns, values))
        if (
            line != header
            and line.count('"') % 2 == 0
            and len(values) == len(columns)
            and record.get("idp")
        ):
            metadata = {"file_id": file["file_id"], "edition_id": file["edition_id"]}
            yield metadata | {name: record.get(name) or None for name in FIELDS}


def test_parsed_result_files_match_stdlib_csv_reader(spark, sample_dir):
    expected = [
        record
        for file in read_table(sample_dir, "result_files")
        for record in parse_valid_records(file)
    ]
    assert_same_rows(feeds.read_result_files(spark, sample_dir), expected)


def test_malformed_lines_are_quarantined_with_reason(spark, make_tables, out):
    header = '"idp",extra,run_no'
    lines = [
        "\N{BOM}" + header,
        'A,x," 0,""7"" "',
        "",
        header,
        'B,x,"open',
        "C,x",
        '"",x,1',
        "D,,",
    ]
    files = [
        make_result_file(1, "\r\n".join(lines)),
        make_result_file(2, "run_no\n5"),
        make_result_file(3, ""),
    ]
    valid_df = feeds.read_result_files(spark, make_tables(result_files=files), out)
    assert sorted((row.idp, row.run_no) for row in valid_df.collect()) == [
        ("A", ' 0,"7" '),
        ("D", None),
    ]
    rejected_df = spark.read.parquet(f"{out}/quarantine/result_lines").select(
        "line", "reason"
    )
    assert dict(rejected_df.collect()) == {
        'B,x,"open': "open_quote",
        "C,x": "field_count",
        '"",x,1': "no_idp",
        "5": "no_idp",
    }
    assert spark.read.parquet(f"{out}/results/edition_id={ALDMERE}").count() == 2


@pytest.mark.parametrize("increments", [1, 3])
def test_refresh_keeps_latest_write_per_path(spark, sample_dir, increments):
    files = sorted(
        read_table(sample_dir, "result_files"),
        key=lambda file: (file["written_at"], file["file_id"]),
    )
    latest = {file["file_path"]: file for file in files}
    expected = [
        {"file_path": path} | record
        for path, file in latest.items()
        for record in parse_valid_records(file)
    ]
    assert_same_rows(
        feeds.refresh_overwritten_files(spark, sample_dir, increments=increments),
        expected,
    )


def test_refresh_ignores_stale_and_duplicate_writes(spark, make_tables, out):
    first_batch = [
        make_result_file(1, "idp\nA\nA", "kept", hours=5),
        make_result_file(2, "idp", "emptied", hours=5),
        make_result_file(3, "idp\nB", "moved"),
    ]
    second_batch = [
        make_result_file(4, "idp\nold", "emptied", 1),
        make_result_file(5, "idp\nC", "moved", edition_id=CORVIK),
    ]
    feeds.refresh_overwritten_files(spark, make_tables(result_files=first_batch), out)
    df = feeds.refresh_overwritten_files(
        spark, make_tables(result_files=[first_batch[0], *second_batch]), out
    )
    assert sorted((row.file_path, row.idp) for row in df.collect()) == [
        ("kept", "A"),
        ("kept", "A"),
        ("moved", "C"),
    ]


def test_export_round_trips_edge_case_strings(spark, make_tables, out):
    texts = [
        "007",
        " pad ",
        "\t",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "a\nb",
        "a\r\nb",
        "a\r",
        "\r",
        "\\",
        '\\"',
        "#1",
        "ü😀",
    ]
    texts += ["null", "NaN", "\N{BOM}x", "a\x00b", "\x00", "run_no", "x" * 50_000]
    rows = [
        make_feed_row(text, **dict.fromkeys(FIELDS[1:], text)) for text in [*texts, ""]
    ]
    data_dir = make_tables(result_rows=rows)
    feeds.export_result_feeds(spark, data_dir, out)
    expected = [
        {"race": "aldmere", "race_year": 2021} | dict.fromkeys(FIELDS, text)
        for text in [*texts, None]
    ]
    assert_same_rows(feeds.export_result_feeds(spark, data_dir, out), expected)


def test_raw_files_are_sorted_by_bib_and_only_selected_editions_are_overwritten(
    spark, sample_dir, make_tables, out
):
    def read_bibs(edition_id):
        files = sorted(Path(out, "raw_csv", f"edition_id={edition_id}").glob("*.csv"))
        return [
            row["run_no"]
            for file in files
            for row in csv.DictReader(file.read_text().splitlines())
        ]

    raw = to_records(feeds.assemble_raw_runners(spark, sample_dir, out))
    expected = sorted(
        (row["run_no"] or "" for row in raw if row["edition_id"] == 10),
        key=lambda bib: (not bib, bib),
    )
    assert read_bibs(10) == expected
    assert sum(
        row.n_joined_rows
        for row in spark.read.json(f"{out}/reports/feed_join").collect()
    ) == len(raw)

    rows = [
        make_feed_row("A", run_no="1"),
        make_feed_row("A", run_no="2", edition_id=10),
    ]
    feeds.assemble_raw_runners(
        spark, make_tables(result_rows=rows, split_rows=rows), out, edition_ids=[1, 2]
    )
    assert (read_bibs(1), read_bibs(2), read_bibs(10)) == (["1"], [], expected)


def test_upsert_commits_batches_atomically_and_resumes_after_interruption(
    spark, make_tables, out, monkeypatch
):
    rows = [
        make_feed_row("A", hours=5, batch_no=1, run_no="first", half="01:30:00"),
        make_feed_row("B", hours=5, batch_no=1, run_no="newest"),
        make_feed_row("C", hours=1, batch_no=1, run_no="untouched", edition_id=CORVIK),
        make_feed_row("A", hours=6, batch_no=2, run_no="corrected"),
        make_feed_row("B", hours=4, batch_no=2, run_no="late"),
        make_feed_row("A", hours=6, batch_no=3, run_no="tied"),
    ]
    original_write = Journal.write

    def fail_on_second_batch(journal, document):
        if len(document["applied"]) == 2:
            raise InterruptedError
        original_write(journal, document)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Journal, "write", fail_on_second_batch)
        feeds.upsert_result_rows(spark, make_tables(result_rows=rows), out)
    committed_df = feeds.upsert_result_rows(spark, make_tables(result_rows=[]), out)
    assert sorted(row.run_no for row in committed_df.collect()) == [
        "first",
        "newest",
        "untouched",
    ]

    row_in_applied_batch = make_feed_row("D", batch_no=1)
    resumed_df = feeds.upsert_result_rows(
        spark, make_tables(result_rows=[*rows, row_in_applied_batch]), out
    )
    assert sorted((row.run_no, row.half) for row in resumed_df.collect()) == [
        ("corrected", None),
        ("newest", None),
        ("untouched", None),
    ]


def test_upsert_writes_only_batch_rows_without_rewriting_table(
    spark, sample_dir, make_tables, out
):
    def count_rows_on_disk():
        return spark.read.parquet(f"{out}/current_results/v*").count()

    n_runners = feeds.upsert_result_rows(spark, sample_dir, out).count()
    n_rows_before = count_rows_on_disk()
    row_by_edition = {
        row["edition_id"]: row for row in read_table(sample_dir, "result_rows")
    }
    batch = [
        row | {"batch_no": 99, "scraped_at": timestamp_at(90_000), "run_no": "new"}
        for row in row_by_edition.values()
    ]
    upserted_df = feeds.upsert_result_rows(spark, make_tables(result_rows=batch), out)
    assert (
        count_rows_on_disk() - n_rows_before
        == upserted_df.filter("run_no = 'new'").count()
        == len(batch)
    )
    assert upserted_df.count() == n_runners


def test_full_rerun_clears_edition_with_no_matching_join_keys(spark, make_tables, out):
    results = [make_feed_row("A"), make_feed_row("B", edition_id=CORVIK)]
    feeds.assemble_raw_runners(
        spark, make_tables(result_rows=results, split_rows=results), out
    )
    feeds.assemble_raw_runners(
        spark, make_tables(result_rows=results, split_rows=results[:1]), out
    )
    assert [
        row.idp for row in spark.read.csv(f"{out}/raw_csv", header=True).collect()
    ] == ["A"]

    feeds.assemble_raw_runners(
        spark,
        make_tables(result_rows=results, split_rows=[]),
        out,
        edition_ids=[CORVIK],
    )
    report_df = spark.read.json(f"{out}/reports/feed_join").select(
        "edition_id", "n_joined_rows"
    )
    assert dict(report_df.collect()) == {ALDMERE: 1, CORVIK: 0}
