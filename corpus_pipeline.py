"""Corpus pipeline from raw documents to token ids: language filtering, deduplication, decontamination, mixing, packing.

Each stage consumes the output of the previous one. All stages except the last preserve the input schema,
including any extra columns. All stages accept empty input and process texts of any length without
truncation.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from splitline.llm import (
    decontamination,
    jobs,
    language,
    near_duplicates,
    staging,
    token_files,
)
from splitline.llm.corpus import read_table
from splitline.llm.mixing import SourceMixer


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in the ``lang`` column.

    If ``lang`` is null in every row, all documents containing a letter are kept. Duplicate rows are kept or
    dropped together, and a tie between two languages does not cause a document to be dropped.
    """
    return language.filter_by_language_score(docs, language.fit_language_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% five-word shingle similarity, keeping the lowest doc_id per cluster.

    Null and blank texts are never treated as duplicates.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain at least half of a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampling duplicates rows; documents with no words are dropped."""
    mixer = SourceMixer(docs)
    return mixer.documents(
        mixer.plan(
            mixer.cycling_weights(jobs.SOURCE_WEIGHTS), jobs.MIX_BUDGET, jobs.MAX_COPIES
        )
    )


def pack_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token ids for every row, including duplicates, and return doc_id, start, n_tokens and ids_crc32.

    A null text produces only the end-of-document token.
    """
    return jobs.pack_documents(docs, output_dir)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_ids", pack_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet.

    Token files are written to ``output_dir`` and checkpoints to its ``stages`` subdirectory, so an interrupted
    run can resume. Token files are never overwritten, so different input needs a different directory. Without
    ``output_dir``, token files go to a new subdirectory of the cluster's shared directory and nothing else is kept.
    """
    docs = read_table(spark, sf_dir, "documents")
    stages = [(name, _bind_stage(stage, sf_dir)) for name, stage in STAGES]
    if output_dir is None:
        return staging.run_stages(docs, stages)
    pack_stage_name, pack_stage = STAGES[-1]

    def write_token_files(docs: DataFrame) -> DataFrame:
        pack_stage(docs.sparkSession, docs, sf_dir, output_dir)
        return token_files.read_manifest(docs.sparkSession, output_dir)

    stages[-1] = pack_stage_name, write_token_files
    staging.run_stages_with_checkpoints(
        docs, stages, f"{output_dir}/stages", read_table(spark, sf_dir, "benchmark")
    )
    return jobs.list_packed_documents(spark, output_dir)


def _bind_stage(
    stage: Callable[..., DataFrame], sf_dir: str
) -> Callable[[DataFrame], DataFrame]:
    return lambda docs: stage(docs.sparkSession, docs, sf_dir)
