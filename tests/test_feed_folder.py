"""Test ingestion of externally produced feed folders. All records in this file are synthetic."""

import csv
import gzip
import io
import json
import random
from pathlib import Path

import pytest

from splitline.operators import text_records
from splitline.operators.result_files import RECORD_FIELDS
from splitline.plans import end_to_end, feeds
from splitline.races import RACES
from splitline.sources.feed_folder import FeedFolder
from splitline.sources.schemas import RESULT_FIELDS, SPLIT_FIELDS
from splitline.sources.tables import Edition
from tests.support.builders import ALDMERE, CORVIK, make_feeds, make_raw_runner
from tests.support.chains import assemble_and_clean
from tests.support.compare import assert_same_rows, read_table, to_records


def write_files(folder: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    return str(folder)


def to_csv_text(fields, rows, line_terminator="\r\n") -> str:
    writer = csv.DictWriter(
        buffer := io.StringIO(),
        fields,
        extrasaction="ignore",
        lineterminator=line_terminator,
    )
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def read_feed_records(spark, folder, fields=("idp", "note"), file_format="csv"):
    records = FeedFolder(spark, folder, file_format).records(fields).collect()
    valid = sorted(
        (tuple(row[name] for name in fields) for row in records if not row.reason),
        key=repr,
    )
    return valid, sorted((row.line, row.reason) for row in records if row.reason)


@pytest.fixture(scope="module")
def small_blocks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "400")
    return session


def test_folder_with_mixed_headers_matches_result_files_table(
    spark, sample_dir, tmp_path
):
    files = {
        f"{row['file_id']}.csv": row["csv_text"]
        for row in read_table(sample_dir, "result_files")
    }
    valid_df = (
        FeedFolder(spark, write_files(tmp_path, files))
        .records(RECORD_FIELDS)
        .filter("reason IS NULL")
    )
    assert valid_df.filter("written_at IS NULL").isEmpty()
    actual_df = valid_df.selectExpr(
        r"bigint(regexp_extract(file_path, '(\\d+).csv$')) AS file_id", *RECORD_FIELDS
    )
    assert_same_rows(
        actual_df, feeds.read_result_files(spark, sample_dir).drop("edition_id")
    )


def test_quoted_newlines_are_preserved_across_input_partitions(small_blocks, tmp_path):
    rng = random.Random(3)
    tokens = ['"', '"', ",", "\n", "\n", "\r\n", " ", "é", "007", "idp,note"]

    def make_fuzz_text():
        return "".join(rng.choices(tokens, k=rng.randrange(7)))

    rows = [
        {"idp": f"{make_fuzz_text()}{i}", "note": make_fuzz_text()} for i in range(400)
    ]
    rows.append({"idp": "long", "note": "many lines\n" * 150})
    files = {"a.csv": "\N{BOM}" + to_csv_text(["idp", "note"], rows[:200])}
    files["b/c.csv"] = to_csv_text(["note", "idp"], rows[200:], "\n")
    expected = sorted(((row["idp"], row["note"] or None) for row in rows), key=repr)
    assert read_feed_records(small_blocks, write_files(tmp_path, files)) == (
        expected,
        [],
    )


def test_malformed_csv_line_does_not_affect_other_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_records, "MAX_RECORD_BYTES", 60)
    files = {
        "stray.csv": '\n\nidp,note\nA,"open\nB,plain\nC,"x,y"\n\N{BOM}idp,note\nidp,note\n\r\n'
        'D,5\'10"\nE\n,nobody\nF,"two\nlines"',
        "endless.csv.gz": 'note,idp\n"open,G\n' + "z,H\n" * 30,
        "empty.csv": "",
        "notes.txt": "idp\nnot a feed",
    }
    valid, rejected = read_feed_records(spark, write_files(tmp_path, files))
    assert set(valid) == {
        ("B", "plain"),
        ("C", "x,y"),
        ("D", "5'10\""),
        ("F", "two\nlines"),
        ("H", "z"),
    }
    assert valid.count(("H", "z")) == len(valid) - 4 == 30
    assert rejected == [
        ('"open,G', "open_quote"),
        (",nobody", "no_idp"),
        ('A,"open', "open_quote"),
        ("E", "field_count"),
    ]


def test_reads_json_lines_and_json_arrays(spark, tmp_path):
    files = {
        "lines.jsonl": '{"idp": 7, "note": ["a", "b"], "more": {}}\r\n\n{"note": "x"}\n{"idp": "cut',
        "array.json": '[\n{"note": ["a", null], "idp": "007"},\n{"idp": "B", "note": "[\\"a\\"]"},\n'
        '{"idp": "C", "note": ""}\n]',
    }
    valid, rejected = read_feed_records(
        spark, write_files(tmp_path, files), file_format="json"
    )
    assert valid == [("007", "['a', None]"), ("7", "a,b"), ("B", '["a"]'), ("C", None)]
    assert rejected == [('{"idp": "cut', "not_json"), ('{"note": "x"}', "no_idp")]


def test_json_parsing_is_independent_of_formatting(small_blocks, tmp_path):
    rng = random.Random(6)
    tokens = ['"', "{", "}", "}, {", ": {", "\\", "\n", "[", "],", "é", '{"idp": "no"}']
    rows = [
        {"idp": str(i), "note": "".join(rng.choices(tokens, k=4))} for i in range(40)
    ]
    rows += [
        {"more": {"idp": "inner", "still": {}}, "idp": "nested", "note": "x" * 900},
        rows[0],
    ]
    files = {
        "one_line.json": json.dumps(rows),
        "end_to_end.json": "".join(map(json.dumps, rows)),
        "indented.json": "\N{BOM}"
        + json.dumps(rows, indent=4, ensure_ascii=False).replace("\n", "\r\n"),
        "cuddled.json.gz": json.dumps(rows, indent=0).replace("},\n{", "}, {"),
        "streamed.json": "\n".join(
            json.dumps(row, indent=rng.choice([None, 2])) for row in rows
        ),
    }
    expected = sorted(
        [(row["idp"], row["note"]) for row in rows] * len(files), key=repr
    )
    folder = write_files(tmp_path, files | {"nobody.json": "[]"})
    assert read_feed_records(small_blocks, folder, file_format="json") == (expected, [])


def test_malformed_json_object_does_not_affect_other_records(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_records, "MAX_RECORD_BYTES", 60)
    files = {
        "one_line.json": '[{"idp": "A"}, {"idp": }, oops {"idp": "B", "laps": [{"idp": 1}]}, {"idp": "cut',
        "resumed.json": '[\n{\n"idp": "C"\n},\n{\n"idp": "stop\n{\n"idp": "D"\n}\n{\n'
        + "endless\n" * 10,
    }
    valid, rejected = read_feed_records(
        spark, write_files(tmp_path, files), ["idp"], "json"
    )
    malformed_lines = [
        '{"idp": }',
        "oops ",
        '{"idp": "cut',
        '{\n"idp": "stop',
        "{",
        *["endless"] * 10,
    ]
    assert valid == [(idp,) for idp in "ABCD"] and rejected == [
        (line, "not_json") for line in sorted(malformed_lines)
    ]


def test_files_of_unselected_editions_are_not_read(spark, tmp_path):
    folder = write_files(tmp_path, {"aldmere2021_res.csv": "idp\nA"})
    Path(folder, "aldmere2022_res.csv.gz").write_text("not what its name says")
    records_df = FeedFolder(spark, folder).read("result", [Edition(4, "aldmere", 2021)])
    assert records_df.select("edition_id", "idp").collect() == [(4, "A")]


def test_clean_feed_folder_quarantines_rejects_and_reports_missing_files(
    spark, make_tables, tmp_path, out
):
    runners = [
        make_raw_runner(1, ALDMERE, run_no='0,"1"\n'),
        make_raw_runner(2, ALDMERE, gender=None),
    ]
    rows = make_feeds(*runners, make_raw_runner(3, ALDMERE, idp=""))["split_rows"]
    files = {
        "aldmere/aldmere2021/aldmere2021_res.csv": to_csv_text(
            [*RESULT_FIELDS, "idp"], [*rows, rows[0]]
        ),
        "elsewhere/aldmere2021_splits.csv": to_csv_text(
            ["idp", *SPLIT_FIELDS[::-1]], rows
        ),
        "corvik2021_res.csv": to_csv_text(["idp"], rows[:1]),
        "corvik2021_splits.json": json.dumps({"idp": "R1"}),
    }
    folder = write_files(tmp_path / "my feeds", files)
    races = ["aldmere", "corvik"]
    clean_df = end_to_end.clean_feed_folder(spark, make_tables(), folder, out, races)
    assert (
        clean_df.select("race", "idp", "run_no", "k_5_time").collect()
        == [("aldmere", "R1", '0,"1"\n', 1500)] * 2
    )
    assert [
        spark.read.parquet(f"{out}/{name}").count()
        for name in ("raw", "clean", "quarantine/clean")
    ] == [3, 2, 1]
    [rejected] = spark.read.parquet(f"{out}/quarantine/split_records").collect()
    assert rejected.reason == "no_idp" and rejected.file_path.endswith(
        "elsewhere/aldmere2021_splits.csv"
    )
    missing_files_df = spark.read.json(f"{out}/reports/editions_without_file")
    assert missing_files_df.select("edition_id", "feed").collect() == [
        (CORVIK, "split")
    ]
    files_after = {
        str(path.relative_to(folder)): path.read_bytes().decode()
        for path in Path(folder).rglob("*.*")
    }
    assert files_after == files


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_exported_feeds_round_trip(spark, tiny_dir, make_tables, out, file_format):
    editions = read_table(tiny_dir, "editions")
    race_by_edition = {
        edition["edition_id"]: race
        for edition in editions
        for race in RACES
        if race.name == edition["race"]
    }

    def iter_exported_rows(table, fields_attr):
        for row in read_table(tiny_dir, table):
            if (race := race_by_edition[row["edition_id"]]).name in (
                "corvik",
                "fenwarra",
            ):
                yield {
                    name: row[name] or None
                    for name in ("edition_id", *getattr(race, fields_attr))
                }

    for export in (feeds.export_result_feeds, feeds.export_split_feeds):
        assert not export(
            spark, tiny_dir, out, ["corvik", "fenwarra"], file_format=file_format
        ).isEmpty()
    exported = iter_exported_rows("result_rows", "result_fields"), iter_exported_rows(
        "split_rows", "split_fields"
    )
    expected = to_records(
        assemble_and_clean(make_tables, editions, *exported)[1].drop_columns("row_id")
    )
    loaded_df = end_to_end.clean_feed_folder(
        spark, tiny_dir, out, file_format=file_format
    )
    assert expected
    assert_same_rows(loaded_df.drop("run_no"), expected)
