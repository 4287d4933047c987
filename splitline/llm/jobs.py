"""Job entry points that run each operator on the full tables in a data directory."""

import logging
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    make_valid_utf8,
    sha1,
    sha2,
    size,
    transform,
)

from splitline.llm import (
    chat_repair,
    decontamination,
    language,
    merkle,
    near_duplicates,
    quality_rules,
    secret_scan,
    token_files,
    web_archive,
)
from splitline.llm.chat_layouts import TURNS_PER_PART, collect_turns_from_rows
from splitline.llm.chat_template import format_chats, format_records
from splitline.llm.corpus import in_fold, read_table
from splitline.llm.mixing import SourceMixer
from splitline.llm.quality_classifier import score_quality
from splitline.llm.repeats import remove_duplicate_substrings
from splitline.llm.turn_lattice import EditCosts
from splitline.sources.scratch import new_run_dir, staged

log = logging.getLogger(__name__)

SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
MIX_BUDGET = 1.5
MAX_COPIES = 2
END_ID = 1


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mix_sources(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    budget: float = MIX_BUDGET,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Return the number of words each document contributes to the mix. Weights cycle over sources in name order."""
    mixer = SourceMixer(read_table(spark, data_dir, "documents"), seed)
    return mixer.decisions(
        mixer.plan(mixer.cycling_weights(weights), budget, max_copies)
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest of the base rule matches."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    docs = read_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", secret_scan.find_secrets("text").alias("secrets")
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def identify_languages(
    spark: SparkSession, data_dir: str, profile_size: int = 400
) -> DataFrame:
    """Predict each document's language using profiles fitted on a 75% training split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 2, folds=4)
    profiles = language.fit_language_profiles(docs.filter(~held_out), profile_size)
    predictions = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        language.detect_language("text", profiles).alias("found"),
    )
    return predictions.select(
        "doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score"
    )


def apply_quality_rules(
    spark: SparkSession,
    data_dir: str,
    stratum: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute quality metrics and keep or reject each document, using cutoffs calibrated per stratum on the labels."""
    metrics = staged(
        quality_rules.compute_quality_metrics(
            read_table(spark, data_dir, "documents"), stratum
        )
    )
    cutoffs = quality_rules.calibrate_cutoffs(
        metrics, read_table(spark, data_dir, "labels"), risk, confidence
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    decision_cols = ("base_failed", "kept", "severity", "worst_rule", "cutoff")
    return quality_rules.apply_cutoffs(metrics, cutoffs).select(
        "doc_id", *count_cols, *decision_cols
    )


def group_near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, percent: int = 85
) -> DataFrame:
    """Label each document with the minimum doc_id of its connected component in the shingle similarity graph."""
    similarity = near_duplicates.SimilarityConfig(shingle_words, percent)
    return near_duplicates.groups(read_table(spark, data_dir, "documents"), similarity)


def pack_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Write all documents as bit-packed token ids, and return the offsets and checksums read back from the files."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer_file, end_id
    )


def pack_documents(
    docs: DataFrame,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Pack a DataFrame of documents as in `pack_token_ids`. ``output_dir`` defaults to a new shared directory."""
    target_dir = output_dir or new_run_dir(docs.sparkSession)
    token_files.write_tokens(
        docs, target_dir, tokenizer_file or default_tokenizer_file(), end_id
    )
    log.info("wrote token ids to %s", target_dir)
    return list_packed_documents(docs.sparkSession, target_dir)


def list_packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a directory of token files and return each document's stream offset and token id checksum."""
    packed_docs = token_files.read_tokens(spark, data_dir)
    return packed_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def classify_quality(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's quality with a classifier trained on an 80% split, using only positive labels."""
    held_out = in_fold("doc_id", 0, folds=5)
    positive_labels = read_table(spark, data_dir, "labels").filter(
        (col("quality") == 1) & ~held_out
    )
    scored = score_quality(
        read_table(spark, data_dir, "documents"), positive_labels, learn_from=~held_out
    )
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "prior",
    )


def remove_repeated_strings(
    spark: SparkSession, data_dir: str, min_bytes: int = 200
) -> DataFrame:
    """Remove long substrings that occur more than once in the corpus, and summarize the result per document."""
    cleaned = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_bytes
    )
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return cleaned.select(
        "doc_id",
        (length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def format_conversations(
    spark: SparkSession, data_dir: str, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format all conversations as training texts with their loss spans."""
    return format_chats(
        collect_turns_from_rows(
            read_table(spark, data_dir, "conversations"), turns_per_part
        )
    ).drop("turns")


def format_chat_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each line of a directory's ``*.jsonl`` files, in any layout, as a training text, or report the error."""
    lines = spark.read.text(
        data_dir, pathGlobFilter="*.{jsonl,jsonl.gz}", recursiveFileLookup=True
    )
    return format_records(
        lines.filter(col("value").rlike(r"\S")).selectExpr(
            "_metadata.file_path", "value AS record"
        )
    )


def find_contamination(
    spark: SparkSession,
    data_dir: str,
    overlap: decontamination.OverlapConfig = decontamination.OverlapConfig(),
) -> DataFrame:
    """Flag documents that contain the configured percentage of a benchmark item, as fragments in any order."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark, overlap)


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_revisit_bytes: int = web_archive.MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write all pages as packaged WARC records, deduplicating payloads, and list the written records."""
    target_dir = output_dir or new_run_dir(spark)
    web_archive.write_archive(
        read_table(spark, data_dir, "pages"), target_dir, min_revisit_bytes
    )
    log.info("wrote web archives to %s", target_dir)
    return list_archived_pages(spark, target_dir)


def list_archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each record in a directory of archive packages, with the size and SHA-1 of its resolved payload."""
    records = web_archive.read_records(
        web_archive.read_index(web_archive.list_packages(spark, data_dir))
    )
    payload_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    resolved = web_archive.resolve_revisits(
        records.withColumns(payload_cols).drop("payload"), *payload_cols
    )
    return resolved.selectExpr(
        "page_id",
        *payload_cols,
        "record_type",
        "original_page_id AS refers_to",
        "url",
        "problem",
    )


def restore_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore page_id, url and html from archive packages. Corrupt data yields a row with ``problem`` set."""
    records = web_archive.read_records(
        web_archive.read_index(web_archive.list_packages(spark, data_dir), strict=False)
    )
    captures = records.filter(
        "record_type IN ('response', 'revisit') OR problem IS NOT NULL"
    )
    html = make_valid_utf8(col("payload").cast("string")).alias("html")
    return web_archive.resolve_revisits(captures, "payload").select(
        "page_id", "url", html, "problem"
    )


def repair_conversations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    costs: EditCosts = EditCosts(),
) -> DataFrame:
    """Report each conversation's errors and minimum-cost repair. Write the repaired table to ``output_dir``, if set."""
    edits = chat_repair.plan_repairs(
        read_table(spark, data_dir, "conversations"), costs
    )
    if output_dir:
        chat_repair.apply_repairs(edits).write.parquet(
            f"{output_dir}/conversations.parquet"
        )
    return chat_repair.build_repair_report(edits)


def seal_documents(
    spark: SparkSession,
    data_dir: str,
    scheme: merkle.MerkleScheme = merkle.MerkleScheme(),
) -> DataFrame:
    """Build the Merkle manifest: a leaf hash and an inclusion proof for each document, under a single root."""
    return merkle.build_manifest(read_table(spark, data_dir, "documents"), scheme)


def verify_documents(
    spark: SparkSession,
    data_dir: str,
    manifest_dir: str,
    scheme: merkle.MerkleScheme = merkle.MerkleScheme(),
) -> DataFrame:
    """Verify each document in a stored manifest against the Merkle root."""
    docs = read_table(spark, data_dir, "documents")
    manifest = spark.read.parquet(manifest_dir)
    return merkle.verify_manifest(docs, manifest, scheme).drop("proof")
