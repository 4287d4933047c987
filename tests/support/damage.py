"""A copy of the sample tables with injected bad data. All edge-case values are synthetic."""

import random
from pathlib import Path

from splitline.course import SPLIT_COLUMNS, SPLIT_KEYS
from splitline.sources.schemas import TABLES
from tests.support.builders import make_edition, write_tables
from tests.support.compare import read_table

UNKNOWN_EDITION = 9_000_000_001
UNSUPPORTED_EDITION = 77

_EDGE_CASE_CELLS = [
    None,
    "",
    "-",
    " ",
    "–",
    "x",
    "1e1",
    "+9.5",
    "1e-1",
    "1e999",
    "NaN",
    "5d",
    ".5",
    "7.",
    "3:59",
    "20:01",
]
_EDGE_CASE_CELLS += [
    "25:00:01",
    "00:75:00",
    "1:2:3.9",
    "1:2.5",
    "00:20:01\n",
    "12345:00:00",
    "٠١:٠٢:٠٣",
    "'00:20:01'",
    "24.01",
]
_EDGE_CASE_LABELS = {
    "age_cat": [
        None,
        "",
        "80+",
        "Elites",
        "M-15",
        "JA",
        "WH\N{NBSP}1990",
        "Ü45: x",
        "U20",
    ],
    "gender": [None, "", "m", "X"],
    "race_state": [
        None,
        "",
        "Started",
        "started",
        "DNF",
        "Other",
        "Not Started",
        "not started",
        "FINISHED",
    ],
    "last_split": [None, "half", "HALF ", "21 Miles", "Finish"],
}
_EDGE_CASE_TEXT_FIELDS = _EDGE_CASE_LABELS | {
    "run_no": [None, "", "007", ' a,"b"\n'],
    "yob": [None, "5", "21", "22", "1990", " 7"],
}
_EDGE_CASE_NUMBERS = {name: [None, None, 0, 7] for name in SPLIT_COLUMNS}
_STANDARD_LABELS = _EDGE_CASE_LABELS | {"age_cat": ["JB", "ü"], "gender": ["X"]}
_NON_FINITE_VALUES = [None, float("nan"), float("inf"), float("-inf")]

_EDGE_CASES_BY_TABLE = {
    "list_pages": {
        "http_status": [None, 429],
        "html": [None, "", "</html>"],
        "url": ["&num", "x?sex=D&num=1"],
    },
    "detail_pages": {
        "http_status": [None, 429],
        "html": [None, "</html>"],
        "url": ["?idp=&idp=A&", "/12345/?idp=A"],
    },
    "result_rows": {
        name: _EDGE_CASE_TEXT_FIELDS[name] for name in ("run_no", "age_cat", "gender")
    }
    | {"finish": _EDGE_CASE_CELLS},
    "split_rows": {
        key: [None, "", "a", "-,-,-", "['00:20:01', None, None]", "1,2,3,4", ",,"]
        for key in SPLIT_KEYS
    }
    | {
        name: _EDGE_CASE_TEXT_FIELDS[name]
        for name in ("race_state", "last_split", "age_cat", "yob")
    },
    "raw_runners": dict.fromkeys((*SPLIT_COLUMNS, "finish"), _EDGE_CASE_CELLS)
    | _EDGE_CASE_TEXT_FIELDS,
    "typed_runners": _EDGE_CASE_NUMBERS | _STANDARD_LABELS,
    "filled_runners": _EDGE_CASE_NUMBERS | _STANDARD_LABELS | {"imputer": ["KNN"]},
    "dropout_scores": {
        "label": [None, 2, -1],
        "score": [*_NON_FINITE_VALUES, 0.5, 0.0, 1.0],
        "model_name": ["rare"],
    },
    "finish_scores": {
        "y_true": [*_NON_FINITE_VALUES, 8940.5],
        "y_pred": [*_NON_FINITE_VALUES, -1e7],
        "model_name": ["rare"],
    },
}


def write_corrupted_copy(source_dir: str, folder: Path) -> str:
    rng = random.Random(5)
    tables = {name: read_table(source_dir, name) for name in TABLES}
    tables["editions"].append(make_edition(UNSUPPORTED_EDITION, "glenhollow"))
    for name, edge_cases in _EDGE_CASES_BY_TABLE.items():
        for row in tables[name]:
            # Leave some editions of imputed runners intact so there is still data to publish.
            if name == "filled_runners" and row["edition_id"] % 2:
                continue
            # Seed from the row contents so duplicate rows remain identical after corruption.
            rng.seed(repr(row))
            if rng.random() < 0.25:
                column = rng.choice(list(edge_cases))
                row[column] = rng.choice(edge_cases[column])
            if rng.random() < 0.01:
                row["edition_id"] = rng.choice([UNKNOWN_EDITION, UNSUPPORTED_EDITION])
    for name in ("result_rows", "split_rows"):
        tables[name] += rng.choices(tables[name], k=100)
    for row in rng.sample(tables["raw_runners"], 30):
        row |= {f"{key}_time": "?" for key in SPLIT_KEYS}
    return write_tables(folder, **tables)
