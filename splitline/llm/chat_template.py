"""Turns as one training text with a loss mask, and back, in built-in expressions alone.

    <<SYS>>Be brief.<</SYS>>[INST]Hello[/INST]<s>Hi</s>[ROLE]tool[/ROLE]42[/TURN]

Where a text holds one of these control strings, a backslash is put after its first character. One that
already has backslashes there gets one more, so escaping can be undone, and all other text stays as it is.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    format_string,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from splitline.functions.conditions import bind_once
from splitline.llm.chat_layouts import LAYOUTS, Layout, extract_turns_from_records
from splitline.llm.corpus import null_to_empty

ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
# Any other role is spelt out.
_ROLE_OPENS = "[ROLE]"
_ROLE_CLOSES = "[/ROLE]"
_TURN_CLOSES = "[/TURN]"
TRAINED_ROLE = "assistant"

CONTROL_STRINGS = (
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    _ROLE_OPENS,
    _ROLE_CLOSES,
    _TURN_CLOSES,
)
_CONTROL_STRING_PATTERN = "|".join(
    rf"{re.escape(each[0])}\\*+{re.escape(each[1:])}" for each in CONTROL_STRINGS
)
_CONTROL_START_PATTERN = rf"(?=[<\[])(?={_CONTROL_STRING_PATTERN})(.)"
_OPENING_MARKER_PATTERN = "|".join(
    [
        *(re.escape(opens) for opens, _ in ROLE_MARKERS.values()),
        f"{re.escape(_ROLE_OPENS)}(.*?){re.escape(_ROLE_CLOSES)}",
    ]
)
_CLOSING_MARKER_PATTERN = "|".join(
    map(re.escape, [*(closes for _, closes in ROLE_MARKERS.values()), _TURN_CLOSES])
)
_TURN_PATTERN = f"(?s)({_OPENING_MARKER_PATTERN})(.*?)(?:{_CLOSING_MARKER_PATTERN})"


def escape(text: Column) -> Column:
    return regexp_replace(text, _CONTROL_START_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"{_CONTROL_START_PATTERN}\\", "$1")


def format_chats(chats: DataFrame) -> DataFrame:
    """Adds ``formatted`` and ``loss_spans`` from the column ``turns``, overwriting columns of these names.

    The spans, as start and exclusive end in code points, are the assistant's texts without their markers.
    A null role or text is empty. No turns give an empty text, and null turns give null. Texts of any length
    are kept whole, and each row is formatted on its own, with its other columns.
    """

    def framed(turn: Column) -> Column:
        role = null_to_empty(turn["role"])
        spelt_out = concat(lit(_ROLE_OPENS), escape(role), lit(_ROLE_CLOSES))
        opens, closes = (
            coalesce(
                *(
                    when(role == name, pair[side])
                    for name, pair in ROLE_MARKERS.items()
                ),
                otherwise,
            )
            for side, otherwise in enumerate((spelt_out, lit(_TURN_CLOSES)))
        )
        pieces = array(opens, escape(null_to_empty(turn["text"])), closes)
        return struct(
            (role == TRAINED_ROLE).alias("is_trained"), pieces.alias("pieces")
        )

    def advance(state: Column, frame: Column) -> Column:
        before, length, after = (F.length(frame["pieces"][place]) for place in range(3))
        start = state["at"] + before
        span = struct(start.alias("start"), (start + length).alias("end"))
        spans = when(
            frame["is_trained"], concat(state["spans"], array(span))
        ).otherwise(state["spans"])
        return struct((start + length + after).alias("at"), spans.alias("spans"))

    nothing = struct(lit(0), array()).cast(
        "struct<at: long, spans: array<struct<start: long, end: long>>>"
    )
    frames = col("formatted")
    return chats.withColumn("formatted", transform("turns", framed)).withColumns(
        {
            "formatted": array_join(flatten(frames["pieces"]), ""),
            "loss_spans": aggregate(
                frames, nothing, advance, lambda state: state["spans"]
            ),
        }
    )


def format_records(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """From the JSON in ``record``, in any of the layouts, to a training text: `turns_of_records`, `format_chats`."""
    return format_chats(extract_turns_from_records(records, layouts)).drop("turns")


def parse_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text was made from."""

    def turn(written: Column) -> Column:
        named = (
            when(written.startswith(opens), name)
            for name, (opens, _) in ROLE_MARKERS.items()
        )
        role = coalesce(*named, unescape(regexp_extract(written, _TURN_PATTERN, 2)))
        return struct(
            role.alias("role"),
            unescape(regexp_extract(written, _TURN_PATTERN, 3)).alias("text"),
        )

    return transform(regexp_extract_all(formatted, lit(_TURN_PATTERN), 0), turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """What lies under the loss mask, unescaped, one text per span."""

    def under_spans(text: Column) -> Column:
        return transform(
            loss_spans,
            lambda at: unescape(
                substring(text, at["start"] + 1, at["end"] - at["start"])
            ),
        )

    return bind_once(formatted, under_spans)


def compute_round_trip_digests(chats: DataFrame) -> DataFrame:
    """Digests of what a trainer will find in formatted chats (conv_id, part), to hold against their source.

    Per conversation: n_turns; turns_sha256 of role, newline, text, newline for each turn; loss_chars and
    loss_sha256 of the text under the mask; formatted_chars; and n_parts, the training texts that it became.
    SHA-256 can't be put together from parts, so here, unlike in formatting, a conversation has to fit in one row.
    A part that has no formatted text fails the job.
    """
    formatted = col("formatted")
    lost = format_string("conversation %s was not formatted", "conv_id")
    parts = chats.select(
        "conv_id",
        "part",
        parse_turns(formatted).alias("turns"),
        array_join(extract_loss_texts(formatted, col("loss_spans")), "").alias("loss"),
        coalesce(F.length(formatted), raise_error(lost).cast("int")).alias("n_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    texts = struct("part", array_join(lines, "").alias("lines"), "loss")
    whole = parts.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        sort_array(collect_list(texts)).alias("texts"),
        F.sum("n_chars").alias("formatted_chars"),
    )
    loss = array_join("texts.loss", "")
    return whole.select(
        "conv_id",
        "n_turns",
        sha2(array_join("texts.lines", ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
        size("texts").cast("long").alias("n_parts"),
    )
