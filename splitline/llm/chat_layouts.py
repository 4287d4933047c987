"""Normalize chat data in different layouts to a list of turns, using only built-in Spark expressions.

A record's *fingerprint* is the hash of its sorted field paths, such as ``messages[].role``. The layout is
resolved once per fingerprint and declares which fields hold the roles and texts. To support a new record
format, add a `Layout`.
"""

from collections.abc import Mapping, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    create_map,
    element_at,
    expr,
    from_json,
    get,
    isnull,
    lag,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    schema_of_variant,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    try_variant_get,
    when,
    xxhash64,
)

from splitline.functions.conditions import first_matching_label, bind_once
from splitline.llm.corpus import null_to_empty
from splitline.operators.hints import broadcast_if_small
from splitline.operators.ranking import with_running_totals
from splitline.sources.scratch import checkpoint

TURNS_PER_PART = 1024

# Matches one token of `schema_of_variant` output: a type with an optional field name, or a closing bracket.
_SCHEMA_TOKEN_PATTERN = (
    r"(?:(`(?:[^`]|``)*+`|\w+): )?(OBJECT<|ARRAY<|[A-Z_]+(?:\([0-9,]+\))?)|>"
)
# Maximum size of a Spark variant.
_VARIANT_BYTES = 128 << 20
# When sizing a part, each full block of this many bytes in a text counts as one extra turn.
_BYTES_PER_TURN = 32 << 10


class FixedRoleTurn(NamedTuple):
    """Extracts one turn with a fixed role, joining the non-empty ``fields`` with blank lines to form its text."""

    role: str
    fields: tuple[str, ...]
    only_if_filled: bool = False

    def turns(self, record: Column) -> Column:
        text = concat_ws(
            "\n\n",
            *(nullif(_extract_text(record, path), lit("")) for path in self.fields),
        )
        turns = array(_make_turn_struct(lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "")
            if self.only_if_filled
            else turns
        )


class TurnList(NamedTuple):
    """Extracts one turn per array element, taking its text from the first non-null path in ``texts``."""

    path: str
    role: str
    texts: tuple[str, ...]
    role_names: Mapping[str, str] = {}

    def turns(self, record: Column) -> Column:
        role_map = create_map(*map(lit, chain(*self.role_names.items()))).cast(
            "map<string, string>"
        )

        def extract_turn(element: Column) -> Column:
            role = _extract_text(element, self.role)
            text = coalesce(*(_extract_text(element, path) for path in self.texts))
            return _make_turn_struct(
                coalesce(try_element_at(role_map, role), role), text
            )

        return transform(
            try_variant_get(record, f"$.{self.path}", "array<variant>"), extract_turn
        )


class Layout(NamedTuple):
    """A chat format that matches records containing every path in ``needs``. The first matching layout is used."""

    name: str
    needs: tuple[str, ...]
    parts: tuple[FixedRoleTurn | TurnList, ...]


_SYSTEM_TURN = FixedRoleTurn("system", ("system", "system_prompt"), only_if_filled=True)


def _make_prompt_response_layout(
    name: str, prompt: str, response: str, *context: str
) -> Layout:
    return Layout(
        name,
        (prompt, response),
        (
            _SYSTEM_TURN,
            FixedRoleTurn("user", (prompt, *context)),
            FixedRoleTurn("assistant", (response,)),
        ),
    )


LAYOUTS = (
    Layout(
        "messages",
        ("messages[].role",),
        (_SYSTEM_TURN, TurnList("messages", "role", ("content[].text", "content"))),
    ),
    Layout(
        "speakers",
        ("conversations[].from",),
        (
            _SYSTEM_TURN,
            TurnList(
                "conversations",
                "from",
                ("value",),
                {"human": "user", "gpt": "assistant"},
            ),
        ),
    ),
    Layout(
        "parts",
        ("contents[].role", "contents[].parts[].text"),
        (TurnList("contents", "role", ("parts[].text",), {"model": "assistant"}),),
    ),
    _make_prompt_response_layout(
        "instruction_output", "instruction", "output", "input"
    ),
    _make_prompt_response_layout(
        "instruction_response", "instruction", "response", "context"
    ),
    _make_prompt_response_layout("prompt_completion", "prompt", "completion"),
    _make_prompt_response_layout("question_answer", "question", "answer"),
)


def extract_field_paths(record: Column) -> Column:
    """Return the sorted leaf field paths of a variant, independent of values and field order."""
    return _parse_schema_paths(schema_of_variant(record))


def _parse_schema_paths(schema: Column) -> Column:
    def consume_token(state: Column, token: Column) -> Column:
        name, data_type = (
            regexp_extract(token, _SCHEMA_TOKEN_PATTERN, group) for group in (1, 2)
        )
        stack = state["open"]
        path = concat_ws(
            ".", nullif(element_at(stack, -1), lit("")), nullif(name, lit(""))
        )
        return (
            when(
                token == ">",
                state.withField("open", F.slice(stack, 1, size(stack) - 1)),
            )
            .when(
                data_type == "OBJECT<",
                state.withField("open", array_append(stack, path)),
            )
            .when(
                data_type == "ARRAY<",
                state.withField("open", array_append(stack, concat(path, lit("[]")))),
            )
            .otherwise(state.withField("paths", array_append(state["paths"], path)))
        )

    initial_state = struct(array(lit("")), array()).cast(
        "struct<open: array<string>, paths: array<string>>"
    )
    tokens = regexp_extract_all(schema, lit(_SCHEMA_TOKEN_PATTERN), 0)
    return aggregate(
        tokens, initial_state, consume_token, lambda state: sort_array(state["paths"])
    )


def profile_record_schemas(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Profile the JSON schemas in ``record``: fingerprint, paths, n_records and layout (null if none matches)."""
    return _match_layouts(_fingerprint_schemas(records), layouts)


def extract_turns_from_records(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Replace the JSON in ``record`` with ``layout``, ``turns`` (role, text) and ``reason``, overwriting any that exist.

    All rows are kept, including duplicates. Rows without turns get the ``reason`` "no_layout", "not_json" (including
    null records) or "too_large" (over 128 MB). Missing or null roles and texts become empty strings, and non-text
    content, such as images, is skipped.
    """
    schemas = checkpoint(_fingerprint_schemas(records))
    lookup = schemas.join(
        _match_layouts(schemas, layouts).filter("layout IS NOT NULL"), "fingerprint"
    )
    lookup = broadcast_if_small(lookup.select("schema_key", "layout"))
    record = col("record")
    parse_failure_reason = first_matching_label(
        {"too_large": octet_length(record) > _VARIANT_BYTES}, "not_json"
    )
    parsed = records.withColumns(
        {"record": _parsed(record), "reason": parse_failure_reason}
    ).drop("layout")
    matched = parsed.join(
        lookup, xxhash64(schema_of_variant(record)) == lookup["schema_key"], "left"
    )

    def extract_turns(layout: Layout) -> Column:
        return when(
            col("layout") == layout.name,
            concat(*(part.turns(record) for part in layout.parts)),
        )

    reason = when(record.isNull(), col("reason")).when(isnull("layout"), "no_layout")
    turns = coalesce(*map(extract_turns, layouts))
    return (
        matched.drop(lookup["schema_key"])
        .withColumns({"turns": turns, "reason": reason})
        .drop("record")
    )


def collect_turns_from_rows(
    rows: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Aggregate a table with one row per turn into conv_id, part and ``turns``.

    Turn numbers are used only for ordering, with nulls last. Rows with the same turn number are all kept and ordered
    by role and text. A null conv_id is treated as a regular conversation, and extra columns are ignored.

    Each conversation becomes a single part 0 unless it exceeds ``turns_per_part``, with very long texts counting as
    several turns. Longer conversations are split into parts with increasing numbers so that no task collects one in
    full. Splits fall between an assistant turn and the next user turn whenever half a part contains such a boundary.
    """
    message = _make_turn_struct(col("role"), col("text")).alias("said")
    turns = rows.select(
        struct("conv_id").alias("chat"),
        struct(isnull("turn").alias("is_unnumbered"), "turn", message).alias("turn"),
        expr(f"1 + coalesce(octet_length(text), 0) DIV {_BYTES_PER_TURN} AS length"),
        lit(0).cast("long").alias("part"),
    )
    lengths = turns.groupBy("chat").agg(F.sum("length").alias("total"))
    long_chats = broadcast_if_small(lengths.filter(col("total") > turns_per_part))
    if not long_chats.isEmpty():
        split_turns = _split_conversations(
            turns.join(long_chats, "chat", "left_semi"), max(turns_per_part // 2, 1)
        )
        turns = turns.join(long_chats, "chat", "left_anti").union(
            split_turns.select(*turns.columns)
        )
    parts = turns.select("chat.conv_id", "part", "turn").groupBy("conv_id", "part")
    return parts.agg(sort_array(collect_list("turn"))["said"].alias("turns"))


def _split_conversations(turns: DataFrame, chunk_size: int) -> DataFrame:
    """Split conversations into even chunks, moving turns before a chunk's first user prompt to the previous chunk."""
    with_offsets = with_running_totals(turns, ["chat"], ["turn"], end=col("length"))
    window = Window.partitionBy("chat", "stretch")
    role = col("turn.said.role")
    starts_exchange = (role == "user") & (
        lag(role, 1, "assistant").over(window.orderBy("end")) == "assistant"
    )
    return (
        with_offsets.withColumn("stretch", expr(f"(end - length) DIV {chunk_size}"))
        .withColumn("question", when(starts_exchange, col("end")))
        # The end of the conversation is also a valid split point.
        .withColumn(
            "question",
            expr("min(coalesce(question, IF(end = end_total, end + 1, NULL)))").over(
                window
            ),
        )
        .withColumn(
            "part", expr("IF(stretch > 0 AND end < question, stretch - 1, stretch)")
        )
    )


def _parsed(record: Column) -> Column:
    """Parse JSON to a variant, or null. Wrapping it in an array selects the parser with a configurable string limit."""
    options = {"maxStringLen": str(2**31 - 1), "allowSingleQuotes": "false"}
    parsed_array = from_json(
        concat(lit("["), record, lit("]")), "array<variant>", options
    )
    return bind_once(
        parsed_array, lambda values: when(size(values) == 1, get(values, 0))
    )


def _fingerprint_schemas(records: DataFrame) -> DataFrame:
    """Fingerprint each distinct schema once, since parsing a schema string costs far more than generating it."""
    schema = schema_of_variant(_parsed(col("record"))).alias("schema")
    counts = records.groupBy(schema).agg(count("*").alias("n_records"))
    with_paths = counts.withColumns(
        {"schema_key": xxhash64("schema"), "paths": _parse_schema_paths(col("schema"))}
    )
    return with_paths.withColumn("fingerprint", xxhash64("paths")).drop("schema")


def _match_layouts(schemas: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    fingerprints = schemas.groupBy("fingerprint", "paths").agg(
        F.sum("n_records").alias("n_records")
    )
    matches = (
        when(size(array_except(lit(list(layout.needs)), "paths")) == 0, layout.name)
        for layout in layouts
    )
    return fingerprints.withColumn("layout", coalesce(*matches))


def _make_turn_struct(role: Column, text: Column) -> Column:
    return struct(null_to_empty(role).alias("role"), null_to_empty(text).alias("text"))


def _extract_text(value: Column, path: str) -> Column:
    """Extract the text at ``path``. For an array, join its string elements and its objects' texts with newlines."""
    head, array_marker, rest = path.partition("[].")
    if not array_marker:
        return try_variant_get(value, f"$.{head}", "string")

    def get_text(element: Column) -> Column:
        string_value = when(
            schema_of_variant(element) == "STRING", element.cast("string")
        )
        return coalesce(_extract_text(element, rest), string_value)

    return array_join(
        transform(try_variant_get(value, f"$.{head}", "array<variant>"), get_text), "\n"
    )
