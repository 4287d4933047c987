"""Corpus table schemas, plus the word pattern, content hash and fold assignment shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2, substring, unhex

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
    "pages": "page_id long, url string, html string",
}
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def content_key(content: Column | str) -> Column:
    """Return a 16-byte content hash for use as a join key that does not depend on row IDs."""
    return unhex(substring(sha2(content, 256), 1, 32))


def in_fold(doc_id: Column | str, fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of the ID as a string, modulo ``folds``, equals ``fold``. A null ID is in no fold."""
    id_string = (col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string")
    return (crc32(id_string.cast("binary")) % folds).eqNullSafe(fold)
