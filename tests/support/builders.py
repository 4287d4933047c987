"""Builders for small test datasets. All runners, races and URLs are synthetic."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from splitline.course import SPLITS, WEATHER_COLUMNS
from splitline.sources.schemas import TABLES

ALDMERE, BRUNHAVEN, CORVIK, DUNMARSH, ESKERLYN, FENWARRA = range(1, 7)


def make_edition(
    edition_id: int, race: str, race_year: int = 2021, **overrides
) -> dict:
    return {
        "edition_id": edition_id,
        "race": race,
        "race_year": race_year,
        "page_size": 25,
        "list_url": "https://results.example/{0}/?page={1}&sex={2}&num={3}&event={4}",
        "detail_url": "https://results.example/{0}/?idp={1}&lang=EN",
        "list_layout": "table",
        "run_no_at": "td:1",
        "age_cat_at": "td:2",
        "finish_at": "td:3",
        "header_rows": 1,
        "split_match": "position",
        "split_cells": "1,2,3",
        "state_from": "box",
    } | overrides


_RACES = ("aldmere", "brunhaven", "corvik", "dunmarsh", "eskerlyn", "fenwarra")
EDITIONS = [make_edition(edition_id, race) for edition_id, race in enumerate(_RACES, 1)]
WEATHER = [
    {"weather_id": weather_id, "race": race, "race_year": 2021}
    | dict.fromkeys(WEATHER_COLUMNS, 10.0 + weather_id)
    for weather_id, race in enumerate(_RACES, 1)
]


def timestamp_at(hours: float = 0) -> datetime:
    return datetime(2024, 3, 4, tzinfo=UTC) + timedelta(hours=hours)


def make_typed_runner(
    row_id: int, pace: int = 300, splits_run: int = 10, **overrides
) -> dict:
    """Build a typed row for a runner who holds a constant pace and stops after ``splits_run`` splits."""
    row = {
        "row_id": row_id,
        "edition_id": ALDMERE,
        "idp": f"R{row_id}",
        "age_cat": "18-39",
        "gender": "W",
    }
    row |= {
        "race_state": "Finished" if splits_run == 10 else "Started",
        "last_split": SPLITS[splits_run - 1].label,
    }
    distance_km = 0.0
    for split in SPLITS:
        distance_km += split.segment_km
        values = (
            (round(pace * distance_km), pace, round(3600 / pace, 2))
            if split.number <= splits_run
            else (None,) * 3
        )
        row |= dict(zip(split.columns, values))
    return row | overrides


def make_raw_runner(
    row_id: int, edition_id: int, splits_run: int = 10, **overrides
) -> dict:
    """Build an unparsed runner row, paced at 300 s/km or 480 s/mile, that passes every race's cleaning rules."""
    row = make_typed_runner(
        row_id, 480 if edition_id in (DUNMARSH, FENWARRA) else 300, splits_run
    )
    for split in SPLITS:
        time, pace, speed = (row[name] for name in split.columns)
        raw_values = (
            "---"
            if time is None
            else (format_duration(time), format_duration(pace)[3:], f"{speed:.2f}")
        )
        row |= dict(zip(split.columns, raw_values))
    return row | {"edition_id": edition_id, "yob": "90"} | overrides


def format_duration(seconds: int) -> str:
    return f"{seconds // 3600:02d}:{seconds // 60 % 60:02d}:{seconds % 60:02d}"


def make_feed_row(idp: str, hours: float = 0, batch_no: int = 1, **fields) -> dict:
    return {
        "edition_id": ALDMERE,
        "idp": idp,
        "scraped_at": timestamp_at(hours),
        "batch_no": batch_no,
    } | fields


def make_feeds(
    *runners: dict, hours: float = 0, batch_no: int = 1
) -> dict[str, list[dict]]:
    """Build one batch of the result and split feeds from `make_raw_runner` rows."""
    rows = [
        runner
        | {
            split.key: ",".join(runner[name] for name in split.columns)
            for split in SPLITS
        }
        | make_feed_row(runner["idp"], hours, batch_no, edition_id=runner["edition_id"])
        for runner in runners
    ]
    return {"result_rows": rows, "split_rows": rows}


def make_page(page_id: int, url: str, body: str, **overrides) -> dict:
    html = f'<html><head><meta charset="utf-8"></head><body>{body}</body></html>'
    row = {
        "page_id": page_id,
        "edition_id": ALDMERE,
        "url": url,
        "fetched_at": timestamp_at(page_id),
        "http_status": 200,
    }
    return row | {"html": html} | overrides


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name])), path
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)
