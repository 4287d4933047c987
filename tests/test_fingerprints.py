"""Test that settings fingerprints detect changes to user code and data. The imputers here are synthetic."""

import os
import subprocess
import sys
import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark.sql.functions import col

from splitline.sources import fingerprints

USER_MODULES = {
    "own/__init__.py": "",
    "own/shared.py": """
import abc, dataclasses, enum, functools, logging, re
import numpy as np

class Unit(enum.Enum):
    KM = 1.0
    MILE = 1.609

@dataclasses.dataclass
class Limits:
    slowest: int
    classes: set = dataclasses.field(default_factory=lambda: {"a", "b", "c", "d"})

class Base(abc.ABC):
    fade = 1.05
    def __call__(self, pace): return pace * self.fade + self.offset() + self.margin
    @staticmethod
    def offset(): return 11
    @property
    def margin(self): return 12

@functools.cache
def floor(): return 150

def unused(): return 77

log, LIMITS, WEIGHTS, SPLIT = logging.getLogger(__name__), Limits(900), np.array([0.25, 0.75]), re.compile("k_5")
""",
    "own/imputer.py": """
from re import escape, sub
from numpy import median
from pyspark.sql.functions import lit
import own.shared
from own.shared import Base, Unit, floor, log

class Fading(Base):
    def __init__(self): self.start = 13

def impute(pace):
    log.info(sub("_", " ", escape(own.shared.SPLIT.pattern)))
    return lit(median([Fading()(pace) * own.shared.WEIGHTS, floor(), own.shared.LIMITS.slowest])) / Unit.MILE.value
""",
}
_EDIT_TARGETS = [
    "1.609",
    "1.05",
    "11",
    "12",
    "13",
    "150",
    "900",
    "0.25",
    "k_5",
    "self.fade",
]


def test_fingerprint_changes_only_when_imputer_dependencies_change(tmp_path):
    def compute_fingerprint(number: int, edit_target: str) -> str:
        (folder := tmp_path / str(number)).joinpath("own").mkdir(parents=True)
        for name, source in USER_MODULES.items():
            (folder / name).write_text(source.replace(edit_target, f"{edit_target}9"))
        script = f"""from own.imputer import impute, sub; from splitline.sources import fingerprints
sub("fills a cache {number}", "", ""); print(fingerprints.of_settings(impute))"""
        env = os.environ | {
            "PYTHONPATH": str(Path(__file__).parents[1]),
            "PYTHONHASHSEED": str(number),
        }
        return subprocess.check_output(
            [sys.executable, "-c", script], cwd=folder, env=env, text=True
        )

    edits = ["nothing", "nothing", "77", *_EDIT_TARGETS]
    with ThreadPoolExecutor(4) as pool:
        baseline, rerun, with_unused_edit, *edited = pool.map(
            compute_fingerprint, range(len(edits)), edits
        )
    assert baseline == rerun == with_unused_edit
    assert len({baseline, *edited}) == len(_EDIT_TARGETS) + 1


def test_dataframes_and_columns_are_fingerprinted_by_content(spark):
    def fingerprint_imputer(paces, factor=2):
        df = spark.createDataFrame(paces, "`split no` int, pace int")
        scaled_col = col("pace") * factor
        return fingerprints.of_settings(lambda: (spark, df.select(scaled_col)))

    baseline = fingerprint_imputer([(1, 300), (2, None)])
    reordered = fingerprint_imputer([(2, None), (1, 300)])
    assert baseline == reordered
    assert (
        len(
            {
                baseline,
                fingerprint_imputer([(1, 300), (2, 310)]),
                fingerprint_imputer([(1, 300), (2, None)], factor=3),
            }
        )
        == 3
    )


def test_object_without_serialisable_state_logs_warning(caplog):
    assert fingerprints.of_settings(threading.Lock()) == fingerprints.of_settings(
        threading.Lock()
    )
    assert "a lock has no state" in caplog.text
