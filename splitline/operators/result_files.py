"""Parsing of result feeds from a table of whole CSV files, tracking the latest version of overwritten files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    explode_outer,
    floor,
    get,
    regexp_replace,
    split,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructType

from splitline.operators.ranking import get_latest_per_key
from splitline.operators.text_records import split_csv_fields, parse_csv_records
from splitline.sources.merged_table import MERGE_NO
from splitline.sources.schemas import RESULT_FIELDS, RESULT_FILES, RESULT_ROWS

RECORD_FIELDS = ("idp", *RESULT_FIELDS)
WRITE_COLUMNS = ("file_path", "file_id", "edition_id", "written_at")
CONTENTS_SCHEMA = StructType(
    [
        *(RESULT_FILES[name] for name in WRITE_COLUMNS),
        *(RESULT_ROWS[name] for name in RECORD_FIELDS),
    ]
)


def parse_records(files: DataFrame) -> DataFrame:
    """Parse each file into one row per record. ``reason`` is null for valid records; invalid ones keep their ``line``."""
    lines = (
        files.withColumn(
            "lines", split(regexp_replace("csv_text", r"\A\x{FEFF}", ""), r"\r?\n")
        )
        .withColumn("header", get("lines", 0))
        .withColumn("names", split_csv_fields(col("header")))
        # Use explode_outer so that Spark doesn't infer a filter that would split the file a second time.
        .select(*WRITE_COLUMNS, "header", "names", explode_outer("lines").alias("line"))
    )
    return parse_csv_records(lines, RECORD_FIELDS).select(
        *WRITE_COLUMNS, *RECORD_FIELDS, "line", "reason"
    )


def split_into_increments(
    files: DataFrame, n_increments: int
) -> list[tuple[str, DataFrame]]:
    """Split the writes into up to ``n_increments`` time buckets, oldest first, each named by its write count and checksum."""
    micros = unix_micros("written_at")
    min_micros, max_micros = files.agg(F.min(micros), F.max(micros)).first()
    if min_micros is None:
        return []
    bucket = floor(
        (micros - min_micros) / ((max_micros - min_micros) // n_increments + 1)
    )
    bucket_stats = files.groupBy(bucket).agg(
        count("*"), F.hex(bit_xor(xxhash64("file_id")))
    )
    return [
        (f"{n_writes} writes, checksum {checksum}", files.filter(bucket == bucket_no))
        for bucket_no, n_writes, checksum in sorted(bucket_stats.collect())
    ]


def get_latest_contents(files: DataFrame) -> DataFrame:
    """Return the valid records of each path's latest write, plus a marker row with a null ``idp`` for that write.

    The marker row ensures that a write with no valid records still supersedes earlier writes.
    """
    latest = files.join(
        _get_latest_writes(files), ["file_path", "file_id"], "left_semi"
    )
    records = parse_records(latest).filter("reason IS NULL").drop("line", "reason")
    return records.unionByName(latest.select(*WRITE_COLUMNS), allowMissingColumns=True)


def keep_latest_writes(contents: DataFrame) -> DataFrame:
    """Deduplicate merged `get_latest_contents` output, keeping the most recent load of each path's latest write."""
    latest_writes = _get_latest_writes(contents.filter("idp IS NULL"), MERGE_NO)
    return contents.join(latest_writes, latest_writes.columns, "left_semi")


def _get_latest_writes(writes: DataFrame, *tie_breakers: str) -> DataFrame:
    order_by = ["written_at", "file_id", *tie_breakers]
    return get_latest_per_key(
        writes.select("file_path", *order_by), ["file_path"], order_by
    ).drop("written_at")
