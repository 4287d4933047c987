"""Repair conversation structure with minimum-cost edits.

The edits form a shortest path through the `turn_lattice`, computed by `auction`. No task holds more of a conversation
than one *segment* of a few dozen rows. If there are several segments, each is collapsed to a single layer, and these
layers form a shorter lattice that is solved recursively. Its path gives the start and end state of each segment.
"""

from collections.abc import Callable, Iterator
from functools import cache
from hashlib import sha256
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    inline_outer,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    row_number,
    rtrim,
    sort_array,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from splitline.functions.conditions import first_matching_label
from splitline.llm.auction import Arc, AuctionSolver, Layer, collapse_layers
from splitline.llm.batches import iter_slices
from splitline.llm.corpus import content_key, null_to_empty
from splitline.llm.turn_lattice import (
    END,
    OTHER_ROLE,
    START,
    TRUNCATED,
    UNUSABLE,
    EditCosts,
    TurnLattice,
)
from splitline.llm.workspace import Workspace
from splitline.operators.ranking import with_row_numbers

SEGMENT_ROWS = 32
FAULTS = ("blank", "duplicate", "truncated")

_WHITESPACE = " \t\n\x0b\x0c\r"
_VALID_ROLE_PAIRS = ("su", "ua", "au")
_SORT_COLUMNS = ("turn", "role", "text")
_SEGMENT_KEYS = ["chat", "segment"]
_LAYER_SCHEMA = "array<array<struct<cost: long, head: int, label: string>>>"
_EDITS_SCHEMA = "array<struct<edit: string, row: int, new_role: string, cost: long>>"


def plan_repairs(
    rows: DataFrame, costs: EditCosts = EditCosts(), segment_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """Return the minimum-cost edits that make each conversation well-formed, one row per edit.

    The columns are conv_id, ``step`` (the order of edits within a conversation), ``edit`` (the initial of Keep,
    Rerole, Delete or Insert), ``cost``, and the resulting ``role`` and ``text``. The source row is described by
    turn, ``old_role``, ``fault`` and ``is_illegal`` (true if its role cannot follow the previous one).

    A row's fault is the first that applies: blank, duplicate (same role and text as an earlier row) or truncated
    (does not end in ``.``, ``!`` or ``?``). Blank and duplicate rows must be deleted. Roles are compared by initial,
    inserted turns are empty, and cost ties go to the repair whose edit initials sort first.

    Rows are ordered by turn (nulls first), role and text. Null roles and texts become empty strings, and a null
    conv_id is treated as a regular conversation. Texts are never truncated, extra columns are ignored, and empty
    input produces no edits. ``segment_rows`` affects only the numbering of ``step``.
    """
    if segment_rows < 2:
        raise ValueError("a segment must hold at least two rows")
    lattice = TurnLattice(costs)
    with Workspace(rows.sparkSession) as work:
        segments = work.stage(_build_segments(rows, segment_rows, work))
        with_states = _add_boundary_states(
            segments, lambda kinds: lattice.layers(kinds.split()), segment_rows, work
        )
        solve_udf = _make_rowwise_udf(
            lambda kinds, *states: lattice.edits(kinds.split(), *states),
            _EDITS_SCHEMA,
            repeats=True,
        )

        def build_edit_row(edit: Column, index: Column) -> Column:
            row = get("rows", edit["row"])
            return struct(
                # Each row and the end marker produce at most three edits.
                (col("segment") * 3 * (segment_rows + 1) + index).alias("step"),
                *(edit[name].alias(name) for name in ("edit", "cost")),
                coalesce(edit["new_role"], row["role"]).alias("role"),
                null_to_empty(row["text"]).alias("text"),
                row["role"].alias("old_role"),
                *(row[name].alias(name) for name in ("turn", "fault", "is_illegal")),
            )

        solved = with_states.withColumn(
            "edits", solve_udf("layers", "origin", "destination")
        )
        return work.result(
            solved.select(
                "chat.conv_id", inline_outer(transform("edits", build_edit_row))
            )
        )


def apply_repairs(edits: DataFrame) -> DataFrame:
    """Apply the edits from `plan_repairs`, returning conv_id, turn (increasing, with gaps), role and text."""
    return edits.where("edit != 'D'").select(
        "conv_id", col("step").alias("turn"), "role", "text"
    )


def build_repair_report(edits: DataFrame) -> DataFrame:
    """Report each conversation's missing turn numbers (``gaps``), fault counts, ``illegal`` role pairs and cost.

    ``audit`` lists the edit initials in order, and ``repaired_sha256`` is the digest of the repaired turns as
    ``role:text`` lines. Partial SHA-256 digests cannot be merged, so both columns are computed by streaming each
    conversation through a single task, one text at a time.
    """
    chat_key = struct("conv_id").alias("chat")
    counts = edits.groupBy(chat_key).agg(
        coalesce(
            F.max("turn") - F.min("turn") + 1 - count_distinct("turn"), lit(0)
        ).alias("gaps"),
        *(count_if(col("fault") == fault).alias(fault) for fault in FAULTS),
        count_if("is_illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
    )
    line = (
        when(col("edit") != "D", concat_ws(":", "role", "text"))
        .cast("binary")
        .alias("line")
    )
    sorted_edits = (
        edits.select(chat_key, "step", "edit", line)
        .repartition("chat")
        .sortWithinPartitions("chat", "step")
    )
    digests = sorted_edits.mapInArrow(
        _summarize_edit_batches,
        "chat struct<conv_id: long>, audit string, repaired_sha256 string",
    )
    return counts.join(digests, "chat").select(
        "chat.conv_id", *counts.columns[1:], *digests.columns[1:]
    )


def _build_segments(rows: DataFrame, size: int, work: Workspace) -> DataFrame:
    """Split conversations into segments, ordering short ones with windows and range-partitioning long ones."""
    chat_key = struct(col("conv_id").cast("long").alias("conv_id")).alias("chat")
    turns = rows.select(
        chat_key,
        col("turn").cast("long"),
        *(null_to_empty(name).alias(name) for name in ("role", "text")),
    )
    long_chats = work.lookup(turns.groupBy("chat").count().where(col("count") > size))

    chat_window = Window.partitionBy("chat")
    short_df = turns.join(long_chats, "chat", "left_anti").withColumns(
        {
            "place": row_number()
            .over(chat_window.orderBy(*_SORT_COLUMNS))
            .cast("long"),
            "place_total": count("*").over(chat_window),
            "role_before": lag("role").over(chat_window.orderBy(*_SORT_COLUMNS)),
        }
    )
    short_df = short_df.withColumn(
        "first_said", F.min("place").over(Window.partitionBy("chat", "role", "text"))
    )
    if long_chats.isEmpty():
        return _collect_segment_rows(short_df, size)

    long_df = work.stage(
        turns.join(long_chats, "chat", "left_semi").withColumn(
            "copy", monotonically_increasing_id()
        )
    )
    long_df = work.stage(
        with_row_numbers(long_df, ["chat"], [*_SORT_COLUMNS, "copy"]).withColumn(
            "said", content_key("text")
        )
    )
    first_seen = long_df.groupBy("chat", "role", "said").agg(
        F.min("place").alias("first_said"), count("*").alias("n")
    )
    long_df = long_df.join(
        work.lookup(first_seen.where("n > 1")), ["chat", "role", "said"], "left"
    ).join(
        work.lookup(
            long_df.selectExpr("chat", "place + 1 AS place", "role AS role_before")
        ),
        ["chat", "place"],
        "left",
    )
    return _collect_segment_rows(short_df, size).union(
        _collect_segment_rows(long_df, size)
    )


def _collect_segment_rows(numbered_turns: DataFrame, size: int) -> DataFrame:
    """Return one row per segment with its ``rows``, their kinds as ``layers``, and the conversation's ``n_segments``."""
    last_character = substring(rtrim("text", lit(_WHITESPACE)), -1, 1)
    initial = substring("role", 1, 1)
    fault_conditions = (
        last_character == "",
        col("first_said") < col("place"),
        ~last_character.isin(*".!?"),
    )
    fault = first_matching_label(dict(zip(FAULTS, fault_conditions)))
    is_illegal = ~concat(substring("role_before", 1, 1), initial).isin(
        *_VALID_ROLE_PAIRS
    )
    role_code = when(initial.isin(*"sua"), initial).otherwise(OTHER_ROLE)
    kind = when(isnull("fault"), role_code).when(
        col("fault") == "truncated", concat(role_code, lit(TRUNCATED))
    )
    row = struct(
        "place",
        *_SORT_COLUMNS,
        "fault",
        is_illegal.alias("is_illegal"),
        kind.otherwise(UNUSABLE).alias("kind"),
    )
    segment_cols = {
        "segment": expr(f"(place - 1) DIV {size}"),
        "n_segments": expr(f"(place_total - 1) DIV {size} + 1"),
    }
    return (
        numbered_turns.withColumns({"fault": fault, **segment_cols})
        .groupBy(*_SEGMENT_KEYS, "n_segments")
        .agg(sort_array(collect_list(row)).alias("rows"))
        .withColumn(
            "layers",
            concat_ws(
                " ", "rows.kind", when(col("segment") == col("n_segments") - 1, END)
            ),
        )
    )


def _add_boundary_states(
    segments: DataFrame,
    parse_layers: Callable[..., list[Layer]],
    size: int,
    work: Workspace,
) -> DataFrame:
    """Add each segment's start and end state on the shortest path. ``parse_layers`` decodes the ``layers`` column."""
    multi_segment = segments.where("n_segments > 1")
    if multi_segment.isEmpty():
        return segments.withColumns({"origin": lit(START), "destination": lit(START)})

    def find_boundaries(
        stored: list, origin: int, destination: int
    ) -> list[tuple[int, int]]:
        heads = [
            arc.head
            for arc in AuctionSolver(
                _deserialize_layers(stored), destination
            ).shortest_path(origin)
        ]
        return list(zip([origin, *heads], heads))

    collapsed = multi_segment.withColumn(
        "layer",
        _make_rowwise_udf(
            lambda layers: collapse_layers(parse_layers(layers)), _LAYER_SCHEMA
        )("layers"),
    )
    parent_segments = collapsed.groupBy(
        "chat",
        expr(f"segment DIV {size} AS segment"),
        expr(f"(n_segments - 1) DIV {size} + 1 AS n_segments"),
    ).agg(sort_array(collect_list(struct("segment", "layer")))["layer"].alias("layers"))
    state_pairs = _make_rowwise_udf(
        find_boundaries, "array<struct<origin: int, destination: int>>"
    )("layers", "origin", "destination")
    boundary_states = (
        _add_boundary_states(
            work.stage(parent_segments), _deserialize_layers, size, work
        )
        .select(*_SEGMENT_KEYS, posexplode_outer(state_pairs))
        .selectExpr("chat", f"segment * {size} + pos AS segment", "col.*")
    )
    return segments.join(work.lookup(boundary_states), _SEGMENT_KEYS, "left").fillna(
        START, ["origin", "destination"]
    )


def _deserialize_layers(stored: list) -> list[Layer]:
    return [[[Arc(**arc) for arc in arcs] for arcs in layer] for layer in stored]


def _make_rowwise_udf(
    function: Callable, return_type: str, repeats: bool = False
) -> Callable[..., Column]:
    """Wrap a row-wise function as an Arrow UDF. If ``repeats`` is set, results are memoized within each batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def evaluate_batch(*columns: pa.Array) -> pa.Array:
        values = map(
            cache(function) if repeats else function,
            *(column.to_pylist() for column in columns),
        )
        return pa.array(list(values), arrow_type)

    return arrow_udf(evaluate_batch, return_type)


def _summarize_edit_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def summarize_chat(chat_key: dict, edits: Iterator[dict]) -> tuple[dict, str, str]:
        audit = bytearray()
        digest = sha256()
        separator = b""
        for edit in edits:
            audit += edit["edit"].encode()
            if edit["line"] is not None:
                digest.update(separator + edit["line"])
                separator = b"\n"
        return chat_key, audit.decode(), digest.hexdigest()

    edits = chain.from_iterable(
        batch.to_pylist() for batch in iter_slices(batches, "line")
    )
    row_type = pa.struct(
        {
            "chat": pa.struct({"conv_id": pa.int64()}),
            "audit": pa.string(),
            "repaired_sha256": pa.string(),
        }
    )
    for summaries in batched(
        (summarize_chat(*group) for group in groupby(edits, itemgetter("chat"))), 4096
    ):
        yield pa.RecordBatch.from_struct_array(pa.array(summaries, row_type))
