"""Parse CSV and JSON lines into records with named string fields, flagging malformed records with a reason.

Spark's CSV reader maps fields by position, does not report why a line is malformed, and reads a multiline file in a
single task. Each feed file must be parsed against its own header, and one file may hold a third of all runners.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lag,
    last,
    length,
    lit,
    max_by,
    octet_length,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from splitline.functions.cells import format_feed_text
from splitline.functions.conditions import first_matching_label
from splitline.operators.hints import broadcast_if_small, with_pushdown_barrier
from splitline.sources.scratch import staged

# A quote or brace still open after this many bytes is treated as unmatched, and its lines are parsed individually.
MAX_RECORD_BYTES = 16 << 20

_WITHIN_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED = f'"{_WITHIN_QUOTES}"'
_FIELD = rf'{_QUOTED}[^,]*+|(?!")[^,]*+'
_WELL_FORMED_FIELD = rf'{_QUOTED}|(?!")[^,\n]*+'
_QUOTE_STATES = ("outside", "inside")

_MAX_JSON_DEPTH = 32
_JSON_STRING = r'"[^"\\\n]*+(?:\\.[^"\\\n]*+)*+"'
_JSON_OBJECT = reduce(
    lambda inner, _: rf'\{{(?:[^{{}}"]++|{_JSON_STRING}|{inner})*+\}}',
    range(_MAX_JSON_DEPTH),
    "(?!)",
)
# An opening brace starts a record unless it is inside a string or starts a field value.
_UP_TO_NEXT_RECORD = rf"(?:{_JSON_STRING}|:\s*+\{{|[^{{])*+"


def parse_csv_records(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Parse each CSV ``line`` into ``field_names`` columns and a rejection ``reason``; drop ``header`` and ``names``.

    Empty lines and repeated headers are skipped. Missing and empty fields become null; other values are unchanged.
    ``reason`` is null for valid records, and ``line`` is retained only for malformed ones.
    """
    line = col("line")
    fields = col("fields")
    header_names = col("names")
    # The null-safe comparison stops Spark from inferring a filter that would recompute the lines.
    records = lines.filter((line != "") & ~line.eqNullSafe(col("header"))).withColumn(
        "fields", split_csv_fields(line)
    )
    values = {
        name: get(fields, array_position(header_names, name).cast("int") - 1)
        for name in field_names
    }
    error_conditions = {
        "open_quote": has_unclosed_quote(line),
        "field_count": size(fields) != size(header_names),
    }
    return _flag_malformed_records(records, values, error_conditions).drop(
        "header", "names", "fields"
    )


def parse_json_records(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Parse any number of JSON objects per ``line``, optionally in an array, with output as in `parse_csv_records`.

    Numbers are cast to strings, and arrays of cells are serialised as in the CSV feeds. Any text between complete
    objects becomes a malformed record, with only that fragment retained as its ``line``.
    """
    record_texts = regexp_extract_all(
        "line", lit(rf"{_JSON_OBJECT}|(?=[^\s\[\],])\{{?+{_UP_TO_NEXT_RECORD}"), 0
    )
    records = lines.withColumn("line", explode(record_texts)).withColumn(
        "record", try_parse_json("line")
    )
    record = col("record")

    def extract_field(name: str) -> Column:
        array_value, scalar_value = (
            try_variant_get(record, f"$.{name}", dtype)
            for dtype in ("array<string>", "string")
        )
        return coalesce(format_feed_text(array_value), scalar_value)

    return _flag_malformed_records(
        records,
        {name: extract_field(name) for name in field_names},
        {"not_json": record.isNull()},
    ).drop("record")


def split_csv_fields(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.rlike(rf"\A{_QUOTED}\z"), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(rf"\G({_FIELD}),"), 1)
    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, ",")
    )


def has_unclosed_quote(line: Column) -> Column:
    return line.contains('"') & line.rlike(rf'\A(?:(?:{_FIELD}),)*+"{_WITHIN_QUOTES}\z')


def rejoined_lines(lines: DataFrame) -> DataFrame:
    """Merge lines split by quoted line breaks into a single ``line`` when they form a well-formed CSV record.

    Input rows carry ``file_path``, the header's ``names``, and the ordering columns ``block`` and ``place``, which
    are dropped. Any other columns must be constant within a file. Lines that do not form a well-formed record stay
    separate, so an unmatched quote invalidates only its own line rather than the rest of the file.
    """
    file_columns = [
        name for name in lines.columns if name not in ("block", "place", "line")
    ]
    numbered = _with_record_numbers(lines)
    record_keys = ["file_path", "record_no"]
    record_sizes = (
        numbered.filter("is_open")
        .groupBy(*record_keys)
        .agg(F.sum(octet_length("line") + 1).alias("n_bytes"))
    )
    multiline_records = broadcast_if_small(
        record_sizes.filter(col("n_bytes") <= MAX_RECORD_BYTES)
    )

    sorted_lines = sort_array(collect_list(struct("block", "place", "line")))[
        "line"
    ].alias("pieces")
    grouped = (
        numbered.join(multiline_records, record_keys, "left_semi")
        .groupBy(*file_columns, "record_no")
        .agg(sorted_lines)
    )
    record_text = array_join("pieces", "\n")
    is_well_formed = record_text.rlike(
        rf"\A(?:(?:{_WELL_FORMED_FIELD}),)*+(?:{_WELL_FORMED_FIELD})\r?\z"
    )
    is_well_formed &= size(split_csv_fields(record_text)) == size("names")
    merged = grouped.select(
        *file_columns,
        explode(when(is_well_formed, array(record_text)).otherwise(col("pieces"))),
    )
    return (
        numbered.join(multiline_records, record_keys, "left_anti")
        .select(*file_columns, "line")
        .union(merged)
    )


def has_unmatched_closing_brace(line: Column) -> Column:
    return line.rlike(rf'\A(?:[^{{}}"]++|{_JSON_STRING})*+\}}')


def rejoined_objects(lines: DataFrame) -> DataFrame:
    """Merge pretty-printed JSON into one ``line`` per record, as `rejoined_lines` does for CSV.

    Each record extends to the start of the next. JSON strings cannot contain line breaks, so record starts can be
    detected on each line independently, and a truncated record doesn't affect the others. As a trade-off, a
    pretty-printed record that contains an array of objects is treated as malformed.
    """
    file_columns = [
        name for name in lines.columns if name not in ("block", "place", "line")
    ]
    block_keys = ["file_path", "block"]
    record_keys = ["file_path", "record_no"]
    sort_keys = ["block", "place", "part"]
    fragments = regexp_extract_all(
        "line", lit(rf"(?!\z)(?:{_JSON_OBJECT}|\{{)?+{_UP_TO_NEXT_RECORD}"), 0
    )
    n_record_starts = count_if(col("line").startswith("{")).over(
        _cumulative_window(Window.partitionBy(*block_keys).orderBy(*sort_keys))
    )
    exploded = lines.select(
        *file_columns, "block", "place", posexplode(fragments).alias("part", "line")
    )
    exploded = staged(exploded.withColumn("begun", n_record_starts))

    record_offset = F.sum(F.max("begun")).over(
        _cumulative_window(Window.partitionBy("file_path").orderBy("block"))
    ) - F.max("begun")
    block_offsets = broadcast_if_small(
        exploded.groupBy(*block_keys).agg(record_offset.alias("before"))
    )
    numbered = exploded.join(block_offsets, block_keys).withColumn(
        "record_no", col("before") + col("begun")
    )
    record_sizes = numbered.groupBy(*record_keys).agg(
        F.sum(octet_length("line") + 1).alias("n_bytes")
    )
    oversized_records = broadcast_if_small(
        record_sizes.filter(col("n_bytes") > MAX_RECORD_BYTES)
    )
    record_text = array_join(
        sort_array(collect_list(struct(*sort_keys, "line")))["line"], "\n"
    ).alias("line")
    merged = (
        numbered.join(oversized_records, record_keys, "left_anti")
        .groupBy(*file_columns, "record_no")
        .agg(record_text)
    )
    return merged.drop("record_no").union(
        numbered.join(oversized_records, record_keys, "left_semi").select(
            *file_columns, "line"
        )
    )


def _with_record_numbers(lines: DataFrame) -> DataFrame:
    """Add ``is_open`` (the line ends inside quotes) and ``record_no`` (the zero-based record index in the file).

    A block's initial quote state is not known up front, so each block is evaluated for both states. Only one summary
    row per block is then shuffled by file to resolve the actual state.
    """
    line = col("line")
    block_window = Window.partitionBy("file_path", "block").orderBy("place")
    is_open_from_inside = ~line.contains('"') | has_unclosed_quote(
        concat(lit('"'), line)
    )
    transitions = _compose_quote_transitions(
        lines.withColumns(
            {"outside": has_unclosed_quote(line), "inside": is_open_from_inside}
        ),
        block_window,
    )
    end_counts = {
        f"ends_{state}": count_if(~col(state)).over(_cumulative_window(block_window))
        for state in _QUOTE_STATES
    }
    transitions = staged(transitions.withColumns(end_counts))

    file_window = Window.partitionBy("file_path").orderBy("block")
    block_summaries = transitions.groupBy("file_path", "block").agg(
        *(max_by(name, "place").alias(name) for name in (*_QUOTE_STATES, *end_counts))
    )
    n_record_ends = expr("IF(begins_inside, ends_inside, ends_outside)")
    initial_states = (
        _compose_quote_transitions(block_summaries, file_window)
        .withColumn("begins_inside", lag("outside", 1, False).over(file_window))
        .select(
            "file_path",
            "block",
            "begins_inside",
            (
                F.sum(n_record_ends).over(_cumulative_window(file_window))
                - n_record_ends
            ).alias("before"),
        )
    )
    return (
        transitions.join(broadcast_if_small(initial_states), ["file_path", "block"])
        .withColumn("is_open", expr("IF(begins_inside, inside, outside)"))
        .select(
            *lines.columns,
            "is_open",
            (col("before") + n_record_ends - expr("int(NOT is_open)")).alias(
                "record_no"
            ),
        )
    )


def _compose_quote_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row quote state transitions cumulatively over ``window``.

    ``outside`` and ``inside`` indicate whether a quote is left open when starting from that state. A transition
    preserves, toggles or resets the state, so the result depends only on the last reset and the toggles since.
    """
    outside = col("outside")
    inside = col("inside")
    flipped = col("flipped")
    last_reset = last(
        when(outside == inside, outside != flipped), ignorenulls=True
    ).over(_cumulative_window(window))
    return (
        transitions.withColumn(
            "flipped",
            count_if(outside & ~inside).over(_cumulative_window(window)) % 2 == 1,
        )
        .withColumns(
            {
                state: coalesce(last_reset, lit(state == "inside")) != flipped
                for state in _QUOTE_STATES
            }
        )
        .drop("flipped")
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0)


def _flag_malformed_records(
    records: DataFrame,
    values: Mapping[str, Column],
    error_conditions: Mapping[str, Column],
) -> DataFrame:
    parsed = records.withColumns(
        {name: when(value != "", value) for name, value in values.items()}
    )
    flagged = with_pushdown_barrier(
        parsed,
        "reason",
        first_matching_label({**error_conditions, "no_idp": isnull("idp")}),
    )
    return flagged.withColumn("line", when(isnotnull("reason"), col("line")))
