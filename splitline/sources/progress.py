"""Tracks stage completion and input fingerprints per edition, so reruns process only missing or stale editions."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

from splitline.session import run_concurrently
from splitline.sources import fingerprints
from splitline.sources.files import Journal
from splitline.sources.output import OutputStore
from splitline.sources.tables import Edition, get_edition_ids

log = logging.getLogger(__name__)


class Stage(NamedTuple):
    """A per-edition pipeline stage and its dependencies.

    ``work`` is called with the pending editions. It must overwrite its output, because interrupted batches are rerun.
    ``after`` names the upstream stages whose output it reads. ``inputs`` holds its other per-edition inputs, or their
    fingerprints, keyed by edition_id. ``settings`` apply to all editions.
    """

    work: Callable[[list[Edition]], object]
    after: Sequence[str] = ()
    inputs: Sequence[Mapping[int, object]] = ()
    settings: object = None


class ProgressTracker:
    """Tracks completed stages in an output directory, with one journal per stage.

    A stage processes all pending editions in one batch, or in batches of ``editions_at_once`` to limit the work lost
    on failure.
    """

    def __init__(self, output: OutputStore, editions_at_once: int | None = None):
        self._output = output
        self._editions_at_once = editions_at_once

    def finished(self, stage: str) -> dict[int, str | None]:
        """Map the ID of each edition that completed the stage to its recorded fingerprint, if any."""
        recorded = self._journal(stage).read() or {}
        return {
            int(key): recorded[key] if isinstance(recorded, dict) else None
            for key in recorded
        }

    def record(self, stage: str, completed: Mapping[int, str | None]) -> None:
        """Mark editions as completed for the stage."""
        self._journal(stage).write(self.finished(stage) | dict(completed))

    def forget(self, stage: str, edition_ids: Iterable[int]) -> None:
        """Clear the stage's completion records for the given editions."""
        completed = self.finished(stage)
        if (remaining_ids := completed.keys() - set(edition_ids)) != completed.keys():
            self._journal(stage).write(
                {
                    edition_id: completed[edition_id]
                    for edition_id in sorted(remaining_ids)
                }
            )

    def run_all(
        self,
        steps: Sequence[Mapping[str, Stage]],
        editions: Sequence[Edition],
        force: bool = False,
    ) -> dict[str, list[Edition]]:
        """Run the steps sequentially and each step's stages concurrently. Return the editions processed per stage.

        An edition's fingerprint for a stage covers the stage's settings and inputs, plus the edition's upstream
        fingerprints. The edition is skipped if that fingerprint is already recorded, unless ``force`` is set.
        """
        stage_fingerprints: dict[str, dict[int, str]] = {}
        for name, stage in (item for step in steps for item in step.items()):
            stage_fingerprints[name] = _compute_fingerprints(
                editions,
                stage.settings,
                [*stage.inputs, *(stage_fingerprints[s] for s in stage.after)],
            )
            if force:
                self.forget(name, get_edition_ids(editions))
        processed = {}
        for step in steps:
            runs = [
                partial(self._run, name, stage, editions, stage_fingerprints[name])
                for name, stage in step.items()
            ]
            processed |= zip(step, run_concurrently(self._output.spark, runs))
        return processed

    def _run(
        self,
        name: str,
        stage: Stage,
        editions: Sequence[Edition],
        expected_fingerprints: Mapping[int, str],
    ) -> list[Edition]:
        completed = self.finished(name)
        pending = [
            edition
            for edition in editions
            if completed.get(edition.edition_id)
            != expected_fingerprints[edition.edition_id]
        ]
        log.info("stage %s: %d of %d editions to do", name, len(pending), len(editions))
        for batch in batched(pending, self._editions_at_once or len(editions) or 1):
            # Invalidate first, so partial output does not look up to date if the input is reverted after a failure.
            self.forget(name, get_edition_ids(batch))
            stage.work(list(batch))
            self.record(
                name,
                {
                    edition_id: expected_fingerprints[edition_id]
                    for edition_id in sorted(get_edition_ids(batch))
                },
            )
        return pending

    def _journal(self, stage: str) -> Journal:
        return Journal(self._output.spark, self._output.path(f"_progress/{stage}"))


def _compute_fingerprints(
    editions: Sequence[Edition], settings: object, sources: list[Mapping[int, object]]
) -> dict[int, str]:
    settings_fingerprint = fingerprints.of_settings(settings)
    return {
        edition.edition_id: fingerprints.of_settings(
            edition,
            settings_fingerprint,
            [source.get(edition.edition_id) for source in sources],
        )
        for edition in editions
    }
