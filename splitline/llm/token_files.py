"""Store a corpus as a single stream of token ids in bit-packed shards with a Parquet manifest.

Each task attempt writes uniquely named files, and Spark commits the manifest rows of only one
attempt, so readers never see orphaned files from a lost executor.
"""

import os
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    xxhash64,
)

from splitline.llm.batches import release_unused_memory, iter_slices, find_run_starts
from splitline.llm.corpus import null_to_empty
from splitline.llm.encoders import create_encoder, get_max_token_id
from splitline.llm.shard_file import ShardReader, ShardWriter, required_bit_width
from splitline.llm.workspace import Workspace
from splitline.operators.ranking import with_running_totals
from splitline.sources import files

_ENCODE_BATCH_BYTES = 4 << 20
_IDS_PER_CHUNK = 1 << 18


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 1 << 27,
) -> None:
    """Tokenize each row's text, append ``end_id``, and write the token ids to a new folder in doc_id order.

    Null or empty text produces only ``end_id``. Duplicate rows are preserved. Null doc_ids sort last, and
    ties are broken by a hash of the text. A shard is closed once it reaches ``shard_tokens``, and documents
    are never split across shards. The folder must be writable by PyArrow.
    Text is never truncated, extra columns are ignored, and an empty DataFrame produces an empty stream.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a token stream")
    if not 0 <= end_id < 1 << 32:
        raise ValueError("end_id must fit in 32 bits")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    write_partition = partial(
        _write_shards,
        tokenizer=spark.sparkContext.broadcast({"definition": definition}),
        folder=files.qualify_path(spark, folder),
        bits=required_bit_width(max(get_max_token_id(definition), end_id)),
        end_id=end_id,
        shard_tokens=shard_tokens,
    )
    sort_keys = (asc_nulls_last("doc_id"), xxhash64("text"))
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(null_to_empty("text")).alias("text")
    )
    shards = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = shards.mapInArrow(
        write_partition, "file string, n_documents long, n_tokens long"
    )
    with Workspace(spark) as workspace:
        staged_shards = workspace.stage(
            shards.withColumn("shard_no", monotonically_increasing_id())
        )
        shard_offsets = with_running_totals(
            staged_shards.withColumn("stream", lit(0)),
            ["stream"],
            ["shard_no"],
            end=col("n_tokens"),
        )
        manifest = shard_offsets.selectExpr(
            "file", "end - n_tokens AS start", "n_tokens", "n_documents"
        )
        manifest.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shard manifest: file, start (token offset in the stream), n_tokens and n_documents."""
    return spark.read.parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: doc_id, start, n_tokens, and ``ids`` as little-endian 32-bit integers."""
    read_partition = partial(_read_shards, folder=files.qualify_path(spark, folder))
    shards = read_manifest(spark, folder).select("file", "start")
    # Each manifest row represents a whole shard, so partition by row count rather than by manifest size.
    shards = shards.repartition(max(shards.count(), 1))
    return shards.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def open_shard(folder_uri: str, file: str) -> pa.NativeFile:
    """Open a shard listed in the manifest for use with `ShardReader`."""
    fs, path = FileSystem.from_uri(folder_uri)
    return fs.open_input_file(f"{path}/{file}")


def _iter_chunk_bounds(doc_offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return document index ranges that each cover about `_IDS_PER_CHUNK` token ids."""
    return pairwise(
        [
            *find_run_starts(doc_offsets[:-1] // _IDS_PER_CHUNK).tolist(),
            len(doc_offsets) - 1,
        ]
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves it and its word cache.
    worker_cache = tokenizer.value
    if "encoder" not in worker_cache:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        worker_cache["encoder"] = create_encoder(worker_cache["definition"])
    for batch in iter_slices(batches, "text", _ENCODE_BATCH_BYTES):
        encoded = worker_cache["encoder"].encode(batch["text"])
        doc_offsets = encoded.offsets.to_numpy()
        ids = encoded.values.to_numpy()
        for start, stop in _iter_chunk_bounds(doc_offsets):
            lengths = np.diff(doc_offsets[start : stop + 1])
            terminated_ids = np.insert(
                ids[doc_offsets[start] : doc_offsets[stop]], np.cumsum(lengths), end_id
            )
            yield batch["doc_id"][start:stop], lengths + 1, terminated_ids


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    folder: str,
    bits: int,
    end_id: int,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    chunks = _encode_batches(batches, tokenizer, end_id)
    for first_chunk in chunks:
        file = f"shards/{uuid.uuid4().hex}.bin"
        fs.create_dir(f"{path}/shards")
        with fs.open_output_stream(f"{path}/{file}", compression=None) as sink:
            writer = ShardWriter(sink, bits)
            for chunk in chain([first_chunk], chunks):
                writer.add(*chunk)
                if writer.n_tokens >= shard_tokens:
                    break
            writer.close()
        yield pa.record_batch(
            {
                "file": [file],
                "n_documents": [writer.n_documents],
                "n_tokens": [writer.n_tokens],
            }
        )


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_shard(folder, shard["file"]) as source:
            reader = ShardReader(source)
            for start, stop in _iter_chunk_bounds(reader.starts):
                doc_offsets = reader.starts[start : stop + 1]
                byte_offsets, ids = (4 * (doc_offsets - doc_offsets[0])).astype(
                    np.int32
                ), reader.ids(doc_offsets[0], doc_offsets[-1])
                buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[start:stop],
                        "start": shard["start"] + doc_offsets[:-1],
                        "n_tokens": np.diff(doc_offsets),
                        "ids": pa.Array.from_buffers(
                            pa.binary(), stop - start, buffers
                        ),
                    }
                )
        release_unused_memory()
