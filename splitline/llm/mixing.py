"""Mix sources to target weights using Pareto order sampling.

Each source has a target word count. Every document first gets as many full copies as the target allows. The
remainder is sampled with inclusion probabilities that increase with document size, and a document whose
probability reaches one is always included. The others are ranked by random odds divided by inclusion odds, and
a fixed number with the lowest ranks is selected (Rosén, "On sampling with probability proportional to size",
1997). The sample size is fixed per octave (power-of-two size bucket), so it also controls the sampled word count.
Octaves are planned from longest to shortest, each against the target remaining after the longer ones.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count,
    explode,
    expr,
    isnotnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from splitline.llm.corpus import WORD_PATTERN, null_to_empty
from splitline.llm.workspace import Workspace
from splitline.operators.hints import with_join_hint
from splitline.operators.ranking import with_running_totals, with_row_numbers
from splitline.sources.scratch import staged

# Octaves with at most this many documents are planned from their actual random draws, giving exact word counts.
_SMALL_DOC_COUNT = 256


class SourceMixer:
    """Mixes the rows of ``docs`` by ``source``, treating null as a separate source.

    A document's size is its word count, and documents with no words are never sampled. The random draw is
    a hash of the id, text and seed, so results are deterministic regardless of partitioning. Rows with the
    same id, text and source are all counted, and are included or excluded together. Texts are never
    truncated, extra columns do not affect sampling, and an empty table yields an empty mix.
    """

    def __init__(self, docs: DataFrame, seed: int = 0):
        self._docs, self._seed = docs, seed
        self._sized = staged(
            docs.select(
                "doc_id",
                "source",
                self._size().alias("size"),
                self._draw().alias("draw"),
            )
        )

    def cycling_weights(self, cycle: Sequence[float]) -> DataFrame:
        """Assign weights round-robin to the sources in name order, nulls last."""
        sources = self._sized.select("source", lit(0).alias("corpus")).distinct()
        numbered = with_row_numbers(sources, ["corpus"], [asc_nulls_last("source")])
        weight = lit([float(value) for value in cycle])[
            ((col("place") - 1) % len(cycle)).cast("int")
        ]
        return numbered.select("source", weight.alias("weight"))

    def plan(
        self,
        weights: DataFrame,
        budget: float,
        max_copies: int,
        size_exponent: float = 0.5,
    ) -> DataFrame:
        """Build the sampling plan, with one row per source and document size.

        ``budget`` times the corpus word count is allocated by ``weights`` (source, weight); unlisted sources
        get nothing. Each target is capped at ``max_copies`` times the source's size, and the excess is
        redistributed. Probabilities are proportional to ``size ** size_exponent``, so 0 makes them uniform.
        """
        if budget < 0 or max_copies < 0:
            raise ValueError("budget and max_copies must not be negative")
        with Workspace(self._docs.sparkSession) as workspace:
            size_counts = workspace.stage(
                self._sized.groupBy("source", "size").agg(count("*").alias("n_docs"))
            )
            targets = workspace.lookup(
                _compute_source_targets(
                    size_counts, weights, budget, max_copies, workspace
                )
            )
            with_targets = _join_on_source(
                self._with_few_draws(size_counts, workspace), targets
            )
            schema = f"{with_targets.drop('draw').schema.toDDL()}, certain long, inclusion double, n_drawn long"
            allocated = with_targets.groupBy("source_no").applyInPandas(
                lambda source_pdf: _plan_source_sampling(
                    source_pdf, max_copies, size_exponent
                ),
                schema,
            )
            allocated = workspace.lookup(allocated)

            strata = ["source_no", "octave"]
            candidates = _join_on_source(self._sized, allocated, "size").where(
                "inclusion > 0 AND n_drawn > 0"
            )
            ranked = workspace.stage(
                candidates.select(
                    *strata, "n_drawn", _sampling_rank().alias("last_rank")
                )
            )
            rank_cutoffs = with_row_numbers(ranked, strata, ["last_rank"]).where(
                "place = n_drawn"
            )
            plan = allocated.join(
                workspace.lookup(rank_cutoffs.select(*strata, "last_rank")),
                strata,
                "left",
            )
            columns = (
                "source",
                "size",
                "source_size",
                "target",
                "certain",
                "inclusion",
                "last_rank",
            )
            return with_join_hint(workspace.result(plan.select(*columns)))

    def decisions(self, plan: DataFrame) -> DataFrame:
        """Return doc_id, size, source_size, target, taken (words across all copies), copies and source for each row.

        ``inclusion`` is the probability of one copy beyond the guaranteed ones, and ``draw`` is the row's random draw.
        """
        planned = _join_on_source(self._sized, plan, "size")
        sampled_words = (_num_copies() * col("size")).alias("taken")
        detail_cols = (_num_copies().alias("copies"), "source", "inclusion", "draw")
        return planned.select(
            "doc_id", "size", "source_size", "target", sampled_words, *detail_cols
        )

    def documents(self, plan: DataFrame) -> DataFrame:
        """Return the sampled documents with all their columns, one row per copy."""
        row = struct(self._docs["*"]).alias("row")
        df = self._docs.select(
            row, "source", self._size().alias("size"), self._draw().alias("draw")
        )
        planned = _join_on_source(df, plan, "size")
        exploded_copies = explode(array_repeat(lit(0), _num_copies().cast("int")))
        return planned.select("row", exploded_copies).select("row.*")

    def _with_few_draws(
        self, size_counts: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Count documents (``n_docs``) by source, ``octave`` and size, and also by ``draw`` in small octaves."""
        octave = length(F.bin("size")).cast("long")
        octave_counts = size_counts.groupBy("source", octave.alias("octave")).agg(
            F.sum("n_docs").alias("n_in_octave")
        )
        small_octaves = workspace.lookup(
            octave_counts.where(col("n_in_octave") <= _SMALL_DOC_COUNT)
        )
        draw = when(isnotnull("n_in_octave"), col("draw")).alias("draw")
        joined = _join_on_source(
            self._sized.withColumn("octave", octave), small_octaves, "octave"
        )
        return joined.groupBy("source", "octave", "size", draw).agg(
            count("*").alias("n_docs")
        )

    def _size(self) -> Column:
        return regexp_count(null_to_empty("text"), lit(WORD_PATTERN)).cast("long")

    def _draw(self) -> Column:
        """Return a deterministic uniform draw from the open interval (0, 1)."""
        return (
            shiftrightunsigned(xxhash64(lit(self._seed), "doc_id", "text"), 12) + 0.5
        ) / 2.0**52


def _join_on_source(df: DataFrame, lookup: DataFrame, *extra_keys: str) -> DataFrame:
    """Left join on ``source`` and any extra keys, using null-safe equality."""
    join_keys = ("source", *extra_keys)
    lookup = lookup.withColumnsRenamed({key: f"their_{key}" for key in join_keys})
    joined = df.join(
        lookup, [col(key).eqNullSafe(col(f"their_{key}")) for key in join_keys], "left"
    )
    return joined.drop(*(f"their_{key}" for key in join_keys))


def _sampling_rank() -> Column:
    """Return the Pareto rank (random odds / inclusion odds), or null for a document that can't be sampled."""
    return expr("try_divide(draw / (1 - draw), inclusion / (1 - inclusion))")


def _num_copies() -> Column:
    return col("certain") + when(_sampling_rank() <= col("last_rank"), 1).otherwise(0)


def _compute_source_targets(
    size_counts: DataFrame,
    weights: DataFrame,
    budget: float,
    max_copies: int,
    workspace: Workspace,
) -> DataFrame:
    """Compute each source's target word count by water-filling. Sources reach their cap in order of size / weight.

    Each source gives a candidate number of words per unit weight, assuming that all earlier sources are capped.
    A wrong assumption underestimates it, so the maximum candidate is the level at which redistribution converges.
    """
    sources = size_counts.groupBy("source").agg(
        F.sum(col("size") * col("n_docs")).alias("source_size")
    )
    sources = _join_on_source(
        sources,
        weights.groupBy("source").agg(F.sum("weight").cast("double").alias("weight")),
    )
    sources = workspace.stage(
        sources.withColumns(
            {"source_no": monotonically_increasing_id(), "corpus": lit(0)}
        )
    )
    word_budget = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)

    cap = max_copies * col("source_size")
    weight = col("weight")
    running_totals = with_running_totals(
        sources.where(weight > 0),
        ["corpus"],
        [cap / weight, "source_no"],
        full=cap,
        sum=weight,
    )
    words_per_weight = try_divide(
        word_budget - (col("full") - cap), col("sum_total") - col("sum") + weight
    )
    level = running_totals.agg(F.max(words_per_weight)).first()[0] or 0.0
    target = when(weight > 0, least(cap.cast("double"), level * weight)).otherwise(0.0)
    return sources.select("source", "source_no", "source_size", target.alias("target"))


def _plan_source_sampling(
    source_pdf: pd.DataFrame, max_copies: int, size_exponent: float
) -> pd.DataFrame:
    """Plan one source from its size histogram. The longest document's word count bounds the number of sizes."""
    source_pdf = source_pdf.sort_values(
        ["size", "draw"], ascending=False, ignore_index=True
    )
    size, n_docs, octave, draw = (
        source_pdf[name].to_numpy() for name in ("size", "n_docs", "octave", "draw")
    )
    words = size * n_docs
    remaining_target = source_pdf["target"][0]
    guaranteed_copies = np.zeros_like(size)
    inclusion = np.zeros(len(source_pdf))
    n_drawn = np.zeros_like(size)

    for current_octave in np.unique(octave[size > 0])[::-1]:
        is_pending = (octave <= current_octave) & (size > 0)
        in_octave = is_pending & (octave == current_octave)
        available_words = words[is_pending].sum()
        full_copies, remainder = divmod(
            np.clip(remaining_target, 0, max_copies * available_words), available_words
        )
        inclusion[is_pending] = _capped_inclusion_probabilities(
            size[is_pending] ** float(size_exponent), words[is_pending], remainder
        )
        guaranteed_copies[in_octave] = int(full_copies) + (inclusion[in_octave] >= 1)
        inclusion[inclusion >= 1] = 0
        remaining_target -= guaranteed_copies[in_octave] @ words[in_octave]

        if (is_eligible := in_octave & (inclusion > 0)).any():
            counts, sampled_words = _sample_sizes(
                size[is_eligible],
                n_docs[is_eligible],
                inclusion[is_eligible],
                draw[is_eligible],
            )
            # Shorter documents must be able to cover the residual target, ideally without losing a full copy.
            residuals, shorter_doc_words = (
                remaining_target - sampled_words,
                available_words - words[in_octave].sum(),
            )
            copy_bounds = ((full_copies, full_copies + 1), (0, max_copies))
            violations = [
                np.abs(
                    residuals
                    - np.clip(
                        residuals, low * shorter_doc_words, high * shorter_doc_words
                    )
                )
                for low, high in copy_bounds
            ]
            best_index = np.lexsort(
                (
                    np.abs(counts - n_docs[is_eligible] @ inclusion[is_eligible]),
                    *violations,
                )
            )[0]
            n_drawn[is_eligible], remaining_target = (
                counts[best_index],
                residuals[best_index],
            )
    planned = source_pdf.drop(columns="draw").assign(
        certain=guaranteed_copies, inclusion=inclusion, n_drawn=n_drawn
    )
    return planned.drop_duplicates("size")


def _sample_sizes(
    size: np.ndarray, n_docs: np.ndarray, inclusion: np.ndarray, draw: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an octave's candidate sample sizes and their word counts, which are exact if the draws are known."""
    if np.isnan(draw[0]):
        counts = np.array(
            [np.floor(n_docs @ inclusion), np.ceil(n_docs @ inclusion)], np.int64
        )
        return counts, counts * np.average(size, weights=n_docs * inclusion)
    order = np.argsort(draw / (1 - draw) / (inclusion / (1 - inclusion)))
    return (
        np.r_[0, np.cumsum(n_docs[order])],
        np.r_[0, np.cumsum((size * n_docs)[order])],
    )


def _capped_inclusion_probabilities(
    size_measure: np.ndarray, words: np.ndarray, target_words: float
) -> np.ndarray:
    """Return probabilities proportional to ``size_measure``, capped at 1, that sample ``target_words`` on average."""
    order = np.argsort(-size_measure, kind="stable")
    prefix_sums = np.cumsum(words[order]) - words[order]
    weighted_suffix_sums = np.cumsum((words * size_measure)[order][::-1])[::-1]
    return np.minimum(
        np.max((target_words - prefix_sums) / weighted_suffix_sums, initial=0)
        * size_measure,
        1,
    )
