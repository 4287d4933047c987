"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from splitline.llm.corpus import TABLE_SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "1 2 3",
    "\x00",
    "é ü 😀 漢字",
    "same",
    "same",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "size",
    "row",
    "count",
    "score",
    "draw",
    "bytes",
    "set_no",
    "first",
    "words",
    "seeds",
    "features",
)

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing tion".split(),
    "de": "sch ein ung ach keit ü ö ver pf tz ie ß".split(),
    "fr": "eau é è ou ment elle oi aux ç que le ai".split(),
}
_ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    words = (
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(
        word + rng.choices(["", ",", ".", ".\n"], [30, 2, 2, 1])[0] for word in words
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def corrupt_text(rng: random.Random, text: str) -> str:
    """Corrupt text with one random transform: all caps, trailing symbols or menu-style pipe separators."""
    transform = rng.choice(
        [
            lambda word: f"{word.upper()}!!",
            lambda word: f"{word}$$$",
            lambda word: f"{word} |",
        ]
    )
    return " ".join(map(transform, text.split(" ")))


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        (column.split()[0], _ARROW_TYPES[column.split()[1]])
        for column in TABLE_SCHEMAS[name].split(", ")
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark, name: str, rows: list[tuple]):
    """Create a DataFrame for a corpus table, filling omitted trailing columns with null."""
    return spark.createDataFrame(make_arrow_table(name, rows)).repartition(3)


def documents(spark, rows: list[tuple]):
    """Create a documents DataFrame with extra columns that collide with the operators' internal column names."""
    return table(spark, "documents", rows).selectExpr(
        "*", *(f"'theirs' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def write_tables(folder, **tables: list[tuple]) -> str:
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def stored(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
