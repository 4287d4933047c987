"""Read externally produced feed files in place, without modifying the source folder."""

import re
from collections.abc import Callable, Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    expr,
    left,
    length,
    lit,
    min_by,
    regexp_extract,
    struct,
    try_element_at,
    when,
)

from splitline.operators import text_records
from splitline.operators.hints import broadcast_if_small
from splitline.sources import schemas
from splitline.sources.tables import Edition

# File extension pattern for each format. Any extension may be followed by ".gz".
FORMATS = {"csv": "csv", "json": "json|jsonl|jl"}
# Each feed's file name suffix and its fields other than idp.
FEEDS = {
    "result": ("res", schemas.RESULT_FIELDS),
    "split": ("splits", schemas.SPLIT_FIELDS),
}

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


class FeedFolder:
    """Files such as ``aldmere2021_res.csv`` and ``aldmere2021_splits.csv``, at any depth, or what an export job wrote.

    Files are read as lines, so a large one is spread over many tasks, and those of other editions aren't opened.
    """

    def __init__(self, spark: SparkSession, folder: str, file_format: str = "csv"):
        if file_format not in FORMATS:
            raise ValueError(
                f"unknown feed format {file_format!r}; choose from {list(FORMATS)}"
            )
        self._format = file_format
        self._ending = rf"\.(?:{FORMATS[file_format]})(?:\.gz)?$"
        self._lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)

    def lacking(self, editions: Sequence[Edition]) -> list[tuple[Edition, str]]:
        """Return the (edition, feed) pairs that have no input file."""
        paths, missing = self._lines.inputFiles(), []
        for feed in FEEDS:
            matches = filter(
                None, map(re.compile(self._path_pattern(feed)).search, paths)
            )
            found_names = {"".join(match.groups("")) for match in matches}
            missing += [
                (edition, feed)
                for edition in editions
                if _edition_path_name(edition) not in found_names
            ]
        return sorted(missing)

    def read(self, feed: str, editions: Sequence[Edition]) -> DataFrame:
        """Read one of the `FEEDS` for the given editions, parsed as in `records`, with an ``edition_id`` column."""
        ids_by_name = {
            _edition_path_name(edition): edition.edition_id
            for edition in reversed(editions)
        }
        map_entries = ", ".join(
            f"'{name}', {edition_id}L" for name, edition_id in ids_by_name.items()
        )

        def lookup_edition_id(path_column: str) -> Column:
            name = concat(
                *(
                    regexp_extract(path_column, self._path_pattern(feed), group)
                    for group in (1, 2, 3)
                )
            )
            return try_element_at(
                expr(f"CAST(map({map_entries}) AS map<string, long>)"), name
            )

        lines = self._lines.filter(lookup_edition_id("_metadata.file_path").isNotNull())
        return self._parsed(
            lines,
            ("idp", *FEEDS[feed][1]),
            lookup_edition_id("file_path").alias("edition_id"),
        )

    def records(self, fields: Sequence[str]) -> DataFrame:
        """Parse every file in the configured format, regardless of name. See `text_records.parse_csv_records`.

        Each record includes its ``file_path`` and the file's modification time as ``written_at``. Lines may end in
        LF or CRLF, byte order marks are stripped, and the first non-empty line of a CSV file is its header.
        """
        return self._parsed(
            self._lines.filter(col("_metadata.file_path").rlike(self._ending)), fields
        )

    def _path_pattern(self, feed: str) -> str:
        return rf"/(?:([^/]+)_{FEEDS[feed][0]}|{feed}_feed/race=([^/]+)/race_year=([^/]+)/[^/]+){self._ending}"

    def _parsed(
        self, text_df: DataFrame, fields: Sequence[str], *file_columns: Column
    ) -> DataFrame:
        lines = text_df.selectExpr(
            "_metadata.file_path",
            "_metadata.file_modification_time AS written_at",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS place",
            "value AS line",
        )
        if self._format == "csv":
            return text_records.parse_csv_records(
                _attach_csv_headers(lines, file_columns), fields
            )
        return text_records.parse_json_records(
            _merge_multiline_json(lines, file_columns), fields
        )


def _merge_multiline_json(
    lines: DataFrame, file_columns: Sequence[Column]
) -> DataFrame:
    """Merge lines so that no JSON object spans rows. Only files with multiline objects are shuffled."""
    is_multiline = bool_or(text_records.has_unmatched_closing_brace(col("line"))).alias(
        "is_parted"
    )
    file_metadata = broadcast_if_small(
        lines.groupBy("file_path").agg(is_multiline).select("*", *file_columns)
    )
    return _merge_multiline_records(lines, file_metadata, text_records.rejoined_objects)


def _attach_csv_headers(lines: DataFrame, file_columns: Sequence[Column]) -> DataFrame:
    """Join each record's ``line`` to its file's header. Only files that may have quoted line breaks are shuffled."""
    line = col("line")
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    file_metadata = lines.groupBy("file_path").agg(
        min_by(
            stripped_line, when(stripped_line != "", struct("block", "place"))
        ).alias("header"),
        bool_or(text_records.has_unclosed_quote(line)).alias("is_parted"),
    )
    file_metadata = broadcast_if_small(
        file_metadata.select(
            "*",
            text_records.split_csv_fields(col("header")).alias("names"),
            *file_columns,
        )
    )
    records = _merge_multiline_records(
        lines, file_metadata, text_records.rejoined_lines
    )
    return records.withColumn("line", stripped_line).filter(
        line != concat(lit(_BYTE_ORDER_MARK), "header")
    )


def _merge_multiline_records(
    lines: DataFrame,
    file_metadata: DataFrame,
    merge_lines: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Join lines to their file metadata, applying ``merge_lines`` to files flagged as multiline (``is_parted``)."""
    records = lines.drop("block", "place").join(
        file_metadata.filter("NOT is_parted"), "file_path"
    )
    if not (multiline_files := file_metadata.filter("is_parted")).isEmpty():
        records = records.unionByName(
            merge_lines(lines.join(multiline_files, "file_path"))
        )
    return records.drop("is_parted")


def _edition_path_name(edition: Edition) -> str:
    return quote(f"{edition.race}{edition.race_year}")
