"""Detect documents that contain most of a benchmark item, even if it is fragmented or reordered.

Words are lowercased runs of letters and digits; in scripts written without spaces, each character is a word.
A *seed* is an n-gram of ``min_tile`` words, or the entire item if it is shorter. A tile consists of seeds
shared by a document and an item. A single scan therefore reduces each document to its *candidate seeds*, those
that may occur in the benchmark, and their positions, so document texts are never shuffled. Candidates are
joined to items by seed, and each matching pair is tiled from its shared seeds. As a result, a page that quotes
an entire benchmark costs no more than the equivalent number of pages quoting one item each.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
)

from splitline.llm.batches import (
    iter_slices,
    to_list_array,
    lengths_to_offsets,
    find_run_starts,
)
from splitline.llm.corpus import content_key, null_to_empty, to_utf8_bytes
from splitline.llm.hashing import ALNUM_OR_NON_ASCII_MASK, hash_windows, hash_words
from splitline.llm.tiling import find_greedy_tiles
from splitline.llm.workspace import Workspace
from splitline.operators.hints import with_join_hint

# The seed Bloom filter is capped at 16 MB. Saturating it only adds false-positive candidate seeds.
_FILTER_BITS_PER_SEED = 256
_MAX_FILTER_BITS = 1 << 27
_PROBE_SHIFTS = (0, 32)
_GAP_TOKEN = 0
_UNSPACED_SCRIPTS = (
    r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
)
_TILE_TYPE = pa.struct(dict.fromkeys(("item_at", "doc_at", "length"), pa.int64()))


@dataclass(frozen=True)
class OverlapConfig:
    """Contamination thresholds: an item has leaked if tiles of at least ``min_tile`` words cover ``percent`` of it.

    An item shorter than one tile must match in full. Items with fewer than ``min_item_words`` words, including
    null items, are never reported; increase it to ignore common items such as "yes".
    """

    min_tile: int = 4
    percent: int = 50
    min_item_words: int = 1

    def __post_init__(self):
        if min(self.min_tile, self.min_item_words) < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"not a usable overlap: {self}")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return doc_id, item_id, coverage and ``tiles`` for each pair of a ``docs`` row and an item leaked into it.

    Each tile has item_at, doc_at and length, all measured in words. Tiles are ordered longest first.
    """
    with Workspace(docs.sparkSession) as work:
        leaks = with_join_hint(
            work.result(_compute_leaks(docs, benchmark, overlap, work))
        )
    return _select_content_keys(docs).join(leaks, "key").drop("key")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each row's doc_id, ``contaminated``, n_items, and the item_id and coverage of its highest-coverage leak.

    Ties go to the smallest item_id, and duplicate benchmark rows count once. Clean documents, including all null
    or empty ones, have a null item_id and a coverage of 0. Texts are searched in full regardless of length, extra
    columns are ignored, and an empty benchmark flags no documents.
    """
    with Workspace(docs.sparkSession) as work:
        leak_stats = _compute_leaks(docs, benchmark, overlap, work).groupBy("key")
        top_item_id = min_by("item_id", struct(-col("coverage"), "item_id")).alias(
            "item_id"
        )
        leak_stats = leak_stats.agg(
            count("*").alias("n_items"),
            top_item_id,
            F.max("coverage").alias("coverage"),
        )
        leak_stats = with_join_hint(work.result(leak_stats))
    flagged = (
        _select_content_keys(docs)
        .join(leak_stats, "key", "left")
        .fillna(0, ["n_items", "coverage"])
    )
    return flagged.select(
        "doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "item_id",
        "coverage",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that contain a leaked benchmark item, preserving all columns."""
    with Workspace(docs.sparkSession) as work:
        contaminated = with_join_hint(
            work.result(
                _compute_leaks(docs, benchmark, overlap, work).select("key").distinct()
            )
        )
    return docs.join(
        contaminated,
        content_key(to_utf8_bytes(docs["text"])) == contaminated["key"],
        "left_anti",
    )


def _select_content_keys(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", content_key(to_utf8_bytes("text")).alias("key"))


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig, work: Workspace
) -> DataFrame:
    text = make_valid_utf8(null_to_empty("text")).alias("text")
    items = benchmark.select(col("item_id").cast("long"), text).distinct()
    items = items.mapInArrow(
        partial(_tokenize_benchmark_items, overlap=overlap),
        "item_id long, item array<long>, seeds array<long>",
    )
    items = items.filter(size("item") >= overlap.min_item_words).withColumn(
        "item_no", monotonically_increasing_id()
    )
    items = work.stage(items)
    item_seeds = items.select(
        "item_no",
        size("item").alias("n_words"),
        posexplode("seeds").alias("at", "seed"),
    )

    n_seeds, widths = item_seeds.agg(
        count("*"), collect_set(_seed_width(overlap))
    ).first()
    scan_batches = partial(
        _scan_for_seeds,
        seed_filter=_broadcast_bloom_filter(item_seeds, n_seeds),
        widths=sorted(widths) or [overlap.min_tile],
    )
    candidates = docs.select(content_key(to_utf8_bytes("text")).alias("key"), text)
    candidates = candidates.mapInArrow(
        scan_batches, "key binary, seeds array<long>, places array<array<long>>"
    )
    candidates = work.stage(candidates.dropDuplicates(["key"]))
    doc_seeds = candidates.select("key", explode("seeds").alias("seed"))

    selective_seeds = work.lookup(
        _prune_common_seeds(
            item_seeds, work.lookup(doc_seeds.groupBy("seed").count()), overlap
        )
    )
    pairs = doc_seeds.join(selective_seeds, "seed").select("key", "item_no").distinct()
    tiling_input = _add_shared_seeds(pairs, candidates, items).join(
        with_join_hint(items.drop("seeds")), "item_no"
    )
    tiles_ddl = "tiles array<struct<item_at: long, doc_at: long, length: long>>"
    tile_batches = partial(_tile_pairs, overlap=overlap)
    return tiling_input.repartition("key", "item_no").mapInArrow(
        tile_batches, f"key binary, item_id long, coverage double, {tiles_ddl}"
    )


def _add_shared_seeds(
    pairs: DataFrame, candidates: DataFrame, items: DataFrame
) -> DataFrame:
    """Add ``shared`` to each document-item pair: the seeds they have in common and their document positions."""
    pair_seeds = pairs.join(with_join_hint(items.select("item_no", "seeds")), "item_no")
    pair_seeds = pair_seeds.select(
        "key", "item_no", explode(array_distinct("seeds")).alias("seed")
    )
    seed_positions = candidates.select(
        "key", inline(arrays_zip("seeds", "places")).alias("seed", "places")
    )
    shared_seeds = pair_seeds.join(seed_positions.hint("merge"), ["key", "seed"])
    return shared_seeds.groupBy("key", "item_no").agg(
        collect_list(struct("seed", "places")).alias("shared")
    )


def _prune_common_seeds(
    item_seeds: DataFrame, doc_frequencies: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Drop each item's most frequent seeds while their combined coverage stays below the threshold (prefix filtering).

    A contaminated document must share at least one of the remaining seeds. This prevents a common phrase from
    pairing every document that contains it with every item that does.
    """
    matched = item_seeds.join(doc_frequencies, "seed")
    covered = matched.withColumn(
        "word", explode(sequence("at", col("at") + _seed_width(overlap) - 1))
    )
    per_word = covered.groupBy("item_no", "n_words", "word").agg(
        F.max("count").alias("count")
    )
    n_covered = count("*").over(Window.partitionBy("item_no").orderBy(desc("count")))
    qualifying = per_word.withColumn("n_covered", n_covered).filter(
        _suffices(col("n_covered"), col("n_words"), overlap)
    )
    cutoffs = qualifying.groupBy("item_no").agg(F.max("count").alias("commonest"))
    return (
        matched.join(cutoffs, "item_no")
        .filter("count <= commonest")
        .select("seed", "item_no")
        .distinct()
    )


def _seed_width(overlap: OverlapConfig) -> Column:
    """Return the number of words in each of an item's seeds."""
    return least("n_words", lit(overlap.min_tile))


def _suffices(
    n_covered: Column | int, n_words: Column | int, overlap: OverlapConfig
) -> Column | bool:
    return 100 * n_covered >= overlap.percent * n_words


def _broadcast_bloom_filter(item_seeds: DataFrame, n_seeds: int) -> Broadcast:
    n_bits = min(
        1 << (_FILTER_BITS_PER_SEED * (n_seeds + 1)).bit_length(), _MAX_FILTER_BITS
    )
    probes = array(
        *(shiftright("seed", shift).bitwiseAND(n_bits - 1) for shift in _PROBE_SHIFTS)
    )
    bits = item_seeds.select(explode(probes).alias("bit"))
    bitmasks = (
        bits.groupBy(expr("bit div 64"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return item_seeds.sparkSession.sparkContext.broadcast(bitset)


def _words(texts: pa.Array) -> list[np.ndarray]:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), rf"[^\x00-\x7f\pL\pM\pN]|([{_UNSPACED_SCRIPTS}])", r" \1 "
    )
    return hash_words(
        normalized.cast(pa.large_binary()).to_pylist(), ALNUM_OR_NON_ASCII_MASK
    )


def _tokenize_benchmark_items(
    batches: Iterator[pa.RecordBatch], overlap: OverlapConfig
) -> Iterator[pa.RecordBatch]:
    for batch in iter_slices(batches, "text"):
        items = _words(batch["text"])
        seeds = to_list_array(
            [
                hash_windows(words, min(overlap.min_tile, len(words) or 1))
                for words in items
            ]
        )
        yield pa.record_batch(
            {"item_id": batch["item_id"], "item": to_list_array(items), "seeds": seeds}
        )


def _scan_for_seeds(
    batches: Iterator[pa.RecordBatch], seed_filter: Broadcast, widths: list[int]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_slices(batches, "text"):
        words = _words(batch["text"])
        candidates = np.hstack(
            [_find_candidate_seeds(words, width, seed_filter.value) for width in widths]
        )
        doc_indices, seeds, positions = candidates[
            :, np.lexsort((candidates[1], candidates[0]))
        ]

        seed_starts = find_run_starts(doc_indices, seeds)
        doc_starts = find_run_starts(doc_indices[seed_starts])
        yield pa.record_batch(
            {
                "key": batch["key"].take(doc_indices[seed_starts[doc_starts]]),
                "seeds": _split_at_offsets(doc_starts, seeds[seed_starts]),
                "places": _split_at_offsets(
                    doc_starts, _split_at_offsets(seed_starts, positions)
                ),
            }
        )


def _find_candidate_seeds(
    words: list[np.ndarray], width: int, bloom: np.ndarray
) -> np.ndarray:
    """Return a three-row array with the document index, hash and position of each n-gram passing the Bloom filter."""
    seeds = hash_windows(np.concatenate(words), width)
    offsets = lengths_to_offsets(list(map(len, words)))
    hits = np.arange(len(seeds))
    for shift in _PROBE_SHIFTS:
        bits = (seeds[hits] >> shift) & (64 * len(bloom) - 1)
        hits = hits[(bloom[bits >> 6] >> (bits & 63)) & 1 > 0]
    doc_indices = np.searchsorted(offsets, hits, "right") - 1
    return np.stack([doc_indices, seeds[hits], hits - offsets[doc_indices]])[
        :, hits + width <= offsets[doc_indices + 1]
    ]


def _split_at_offsets(
    starts: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )


def _reconstruct_excerpt(
    item: np.ndarray, shared_seeds: pa.StructArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document words covered by the shared seeds and their positions, with a gap token between runs."""
    seeds, first_occurrences = np.unique(hash_windows(item, width), return_index=True)
    item_positions = first_occurrences[
        seeds.searchsorted(shared_seeds.field("seed").to_numpy())
    ]
    item_positions = np.repeat(
        item_positions, shared_seeds.field("places").value_lengths().to_numpy()
    )
    doc_positions = shared_seeds.field("places").flatten().to_numpy()
    offsets = np.arange(width)
    positions, unique_indices = np.unique(
        np.add.outer(doc_positions, offsets), return_index=True
    )
    words = item[np.add.outer(item_positions, offsets).ravel()[unique_indices]]
    gaps = np.flatnonzero(np.diff(positions) > 1) + 1
    return np.insert(words, gaps, _GAP_TOKEN), np.insert(positions, gaps, -1)


def _tile_pairs(
    batches: Iterator[pa.RecordBatch], overlap: OverlapConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leak_indices, coverages, tilings = [], [], []
        for index in range(len(batch)):
            item = batch["item"][index].values.to_numpy()
            width = min(overlap.min_tile, len(item))
            words, positions = _reconstruct_excerpt(
                item, batch["shared"][index].values, width
            )
            tiles = find_greedy_tiles(item, words, width)
            n_covered = sum(tile.length for tile in tiles)
            if _suffices(n_covered, len(item), overlap):
                leak_indices.append(index)
                coverages.append(n_covered / len(item))
                tilings.append(
                    [
                        (item_start, positions[excerpt_start], length)
                        for item_start, excerpt_start, length in tiles
                    ]
                )
        if leak_indices:
            leaks = (
                batch.select(["key", "item_id"])
                .take(leak_indices)
                .append_column("coverage", pa.array(coverages))
            )
            yield leaks.append_column("tiles", pa.array(tilings, pa.list_(_TILE_TYPE)))
