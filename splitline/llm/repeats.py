"""Exact substring deduplication of a corpus using sharded suffix arrays.

Only suffixes that share their first ``min_bytes`` bytes (their *window*) need to be sorted together.
A window's *anchor* is its minimizer: the minimum hash of its fixed-length substrings. Identical windows have
the same anchor, and adjacent windows usually share one, so they are shuffled as a single *segment*. Spark
partitions the segments into shards by anchor. Each shard sorts its suffixes with the difference-cover algorithm
and compares adjacent suffixes byte by byte, so anchors affect only the partitioning, never the result.

Three optimizations keep shards small without changing the result. Segments whose anchor occurs only once are
filtered out before the shuffle. Identical texts and segments are deduplicated and shuffled once with a count.
Segments of anchors that are still skewed are split again using longer anchors, up to the full window.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from splitline.functions.conditions import bind_once
from splitline.llm.batches import (
    iter_slices,
    joined,
    concat_ranges,
    find_run_starts,
    rebatch_by_group,
)
from splitline.llm.corpus import content_key, to_utf8_bytes
from splitline.llm.hashing import GOLDEN, mix64
from splitline.llm.suffix_array import find_repeated_prefixes
from splitline.llm.workspace import Workspace
from splitline.operators.hints import with_join_hint

_SHARD_BYTES = 128 << 10
_CHUNK_BYTES = 64 << 10
_WINDOWS_PER_SEGMENT = 512


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 200, segments_per_anchor: int = 256
) -> DataFrame:
    """Remove duplicate substrings, returning doc_id, ``removed`` and ``kept`` for every row.

    A byte of the UTF-8 text is removed if it is part of a substring of length ``min_bytes`` that also occurs at
    another position, in the same row or any other. All occurrences are removed, including in duplicate rows. Null
    texts and texts shorter than ``min_bytes`` have nothing removed. ``removed`` lists the maximal spans as start
    and exclusive end. ``kept`` holds the remaining bytes; it is binary because a span may end mid-character. Texts
    of any length are searched in full, extra columns are ignored, and an empty input returns no rows.

    ``segments_per_anchor`` is the skew threshold above which an anchor's segments are split and repartitioned.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    keyed_docs = docs.select("doc_id", to_utf8_bytes("text").alias("bytes")).withColumn(
        "key", content_key("bytes")
    )
    with Workspace(docs.sparkSession) as work:
        search = _DuplicateSubstringSearch(work, min_bytes, segments_per_anchor)
        texts = search.merge_copies(
            keyed_docs.filter(length("bytes") >= min_bytes).withColumn("copies", lit(1))
        )
        spans = _find_exact_duplicate_spans(texts).union(
            search.covered(texts, anchor_bytes=max(min_bytes // 5, 1))
        )
        merged_spans = with_join_hint(work.result(_merge_overlapping_spans(spans)))
    docs_with_spans = keyed_docs.join(merged_spans, "key", "left").withColumn(
        "removed", coalesce("removed", array())
    )
    return docs_with_spans.select(
        "doc_id", "removed", _remove_spans(col("bytes"), col("removed")).alias("kept")
    )


class _DuplicateSubstringSearch:
    def __init__(self, work: Workspace, window: int, segments_per_anchor: int):
        self._work = work
        self._window = window
        self._segments_per_anchor = segments_per_anchor

    def merge_copies(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        aggregations = (
            F.sum("copies").alias("copies"),
            *(F.max(name).alias(name) for name in extra_cols),
        )
        deduplicated = df.groupBy("key", "bytes").agg(*aggregations)
        return self._work.stage(
            deduplicated.withColumn("text_no", monotonically_increasing_id())
        )

    def covered(self, texts: DataFrame, anchor_bytes: int) -> DataFrame:
        """Return (key, start, end) spans covering every window that occurs more than once in the distinct texts."""
        occurrences = self._work.stage(self._shared_segments(texts, anchor_bytes))
        segments = self.merge_copies(occurrences, "anchor", "recurs")
        duplicate_anchors = self._work.lookup(_find_duplicate_anchors(segments))
        is_skewed = (col("count") > self._segments_per_anchor) & lit(
            anchor_bytes < self._window
        )

        shards = segments.join(
            duplicate_anchors.filter(~is_skewed), "anchor", "left_semi"
        ).select("anchor", "key", "bytes")
        spans = _find_exact_duplicate_spans(segments).union(
            shards.repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(
                partial(_find_duplicates_in_shards, window=self._window),
                "key binary, start long, end long",
            )
        )
        if not duplicate_anchors.filter(is_skewed).isEmpty():
            skewed = self._work.stage(
                segments.join(
                    duplicate_anchors.filter(is_skewed), "anchor", "left_semi"
                ).drop("anchor")
            )
            long_anchor_bytes = self._window - self._window // 8
            spans = spans.union(
                self.covered(
                    skewed,
                    (
                        long_anchor_bytes
                        if anchor_bytes < long_anchor_bytes
                        else self._window
                    ),
                )
            )
        merged_spans = self._work.lookup(_merge_overlapping_spans(spans))
        occurrence_spans = occurrences.join(merged_spans, "key").select(
            "owner", "at", inline("removed")
        )
        return occurrence_spans.selectExpr(
            "owner AS key", "at + start AS start", "at + end AS end"
        )

    def _shared_segments(self, texts: DataFrame, anchor_bytes: int) -> DataFrame:
        split_segments = partial(_cut, window=self._window, anchor_bytes=anchor_bytes)
        schema = "text_no long, at int, length int, anchor long, recurs boolean"
        segment_bounds = self._work.stage(
            texts.select("text_no", "bytes").mapInArrow(split_segments, schema)
        )
        duplicate_anchors = self._work.lookup(
            _find_duplicate_anchors(segment_bounds).select("anchor")
        )
        candidates = segment_bounds.join(
            duplicate_anchors, "anchor", "left_semi"
        ).groupBy("text_no")
        candidates = candidates.agg(
            sort_array(collect_list(struct("at", "length", "anchor", "recurs"))).alias(
                "cuts"
            )
        )

        def extract_segments(text: Column) -> Column:
            return transform(
                "cuts",
                lambda c: c.withField(
                    "bytes", substring(text, c["at"] + 1, c["length"])
                ),
            )

        segments = inline(bind_once(col("bytes"), extract_segments))
        occurrences = texts.join(candidates, "text_no").select(
            col("key").alias("owner"), "copies", segments
        )
        return occurrences.withColumn("key", content_key("bytes")).drop("length")


def _find_duplicate_anchors(segments: DataFrame) -> DataFrame:
    """Return anchors shared by multiple segments or repeated within one (as in periodic text), with their ``count``."""
    anchor_counts = segments.groupBy("anchor").agg(
        count("*").alias("count"), F.max("recurs").alias("recurs")
    )
    return anchor_counts.filter("count > 1 OR recurs").drop("recurs")


def _find_exact_duplicate_spans(df: DataFrame) -> DataFrame:
    return df.filter("copies > 1").selectExpr(
        "key", "0L AS start", "bigint(length(bytes)) AS end"
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") > prev_max_end)
        .withColumn("run", count_if("opens").over(window_spec))
        .groupBy("key", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("key")
        .agg(sort_array(collect_list("span")).alias("removed"))
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    def concat_remaining(text: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = concat(spans["start"], array(length(text)))
        # Casting between binary and string preserves the bytes, and only strings can be joined in linear time.
        pieces = zip_with(
            starts,
            ends,
            lambda start, end: substring(text, start + 1, end - start).cast("string"),
        )
        return array_join(pieces, "").cast("binary")

    return bind_once(content, concat_remaining)


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the width each entry covers."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    combined = _rolling_reduce(
        data.astype(np.uint64),
        width,
        lambda left, right: (left ^ (left >> 29)) * GOLDEN + right,
    )
    return mix64(combined).view(np.int64)


def _apply_rolling_in_chunks(
    values: np.ndarray, width: int, rolling_fn: Callable[[np.ndarray, int], np.ndarray]
) -> np.ndarray:
    """Apply a rolling function to overlapping chunks that fit in the CPU cache."""
    starts = range(0, len(values) - width + 1, _CHUNK_BYTES)
    return np.concatenate(
        [
            rolling_fn(values[start : start + _CHUNK_BYTES + width - 1], width)
            for start in starts
        ]
    )


def _cut(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_slices(batches, "bytes", 1 << 20):
        data, offsets = joined(batch["bytes"].to_pylist())
        hashes = _apply_rolling_in_chunks(data, anchor_bytes, _rolling_hashes)
        anchors = _apply_rolling_in_chunks(
            hashes,
            window - anchor_bytes + 1,
            partial(_rolling_reduce, combine=np.minimum),
        )
        starts = np.union1d(find_run_starts(anchors), offsets[:-1])
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        stops = np.minimum(
            np.append(starts[1:], len(anchors)), offsets[row_indices + 1] - window + 1
        )

        # A run past its text's last window yields no segments; a long run, as in periodic text, yields several.
        n_segments = np.maximum(-((starts - stops) // _WINDOWS_PER_SEGMENT), 0)
        starts, stops, row_indices = (
            np.repeat(column, n_segments) for column in (starts, stops, row_indices)
        )
        starts += concat_ranges(0, n_segments) * _WINDOWS_PER_SEGMENT
        candidate_hashes = np.sort(hashes[hashes <= anchors.max()])
        yield pa.record_batch(
            {
                "text_no": batch["text_no"].take(row_indices),
                "at": (starts - offsets[row_indices]).astype(np.int32),
                "length": (
                    np.minimum(stops - starts, _WINDOWS_PER_SEGMENT) + window - 1
                ).astype(np.int32),
                "anchor": anchors[starts],
                "recurs": np.isin(
                    anchors[starts],
                    candidate_hashes[1:][candidate_hashes[1:] == candidate_hashes[:-1]],
                ),
            }
        )


def _find_duplicates_in_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch, bounds in rebatch_by_group(batches, ["anchor"]):
        data, offsets = joined(batch["bytes"].to_pylist())
        has_window = np.zeros(len(data), bool)
        has_window[concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)] = True
        group_starts = offsets[bounds[:-1]]
        shard_bounds = pairwise(
            [*group_starts[find_run_starts(group_starts // _SHARD_BYTES)], len(data)]
        )
        positions = np.concatenate(
            [
                a + find_repeated_prefixes(data[a:b], has_window[a:b], window)
                for a, b in shard_bounds
            ]
        )

        row_indices = np.searchsorted(offsets, positions, "right") - 1
        run_starts = find_run_starts(row_indices, positions - np.arange(len(positions)))
        starts = positions[run_starts] - offsets[row_indices[run_starts]]
        ends = starts + np.diff(run_starts, append=len(positions)) + window - 1
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_indices[run_starts]),
                "start": starts,
                "end": ends,
            }
        )
