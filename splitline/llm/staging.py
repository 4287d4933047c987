"""Run pipeline stages on a corpus sequentially, with checkpoints to resume after the last completed stage."""

import logging
import uuid
from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from splitline.llm.workspace import Workspace
from splitline.sources import fingerprints
from splitline.sources.files import Journal
from splitline.sources.scratch import staged

log = logging.getLogger(__name__)

NamedStage = tuple[str, Callable[[DataFrame], DataFrame]]


def run_stages(docs: DataFrame, stages: Sequence[NamedStage]) -> DataFrame:
    """Run the stages in order, materializing each output as Parquet and deleting it once the next stage completes."""
    *intermediate_stages, (_, final_stage) = stages
    with ExitStack() as stack:
        for _, stage in intermediate_stages:
            with stack.pop_all():
                docs = stack.enter_context(Workspace(docs.sparkSession)).stage(
                    stage(docs)
                )
        return staged(final_stage(docs))


def run_stages_with_checkpoints(
    docs: DataFrame, stages: Sequence[NamedStage], folder: str, *side_inputs: DataFrame
) -> DataFrame:
    """Like `run_stages`, but checkpoint each output in ``folder`` and skip stages that are already checkpointed.

    A checkpoint is reused only if the stage names up to that point and the input files of ``docs`` and ``side_inputs``
    (other tables that the stages read) are unchanged. Each attempt writes a new subfolder, and none are deleted.
    """
    journal = Journal(docs.sparkSession, f"{folder}/_finished")
    checkpoints = journal.read() or {}
    fingerprint = [_fingerprint_input_files(df) for df in (docs, *side_inputs)]
    for name, stage in stages:
        fingerprint = fingerprints.of_settings(fingerprint, name)
        if fingerprint in checkpoints:
            log.info("stage %s is already finished", name)
            docs = docs.sparkSession.read.parquet(
                f"{folder}/{checkpoints[fingerprint]}"
            )
        else:
            checkpoints[fingerprint] = f"{name}-{uuid.uuid4().hex[:8]}"
            docs = staged(stage(docs), f"{folder}/{checkpoints[fingerprint]}")
            journal.write(checkpoints)
    return docs


def _fingerprint_input_files(df: DataFrame) -> dict[int, str]:
    """Fingerprint the input files by path, size and modification time, to avoid reading any text."""
    file_metadata = df.select(
        *(f"_metadata.file_{name}" for name in ("path", "size", "modification_time"))
    )
    return fingerprints.of_rows(file_metadata.withColumn("whole", lit(0)), "whole")
