"""Step-by-step reference implementations of the chained jobs' initial stages, in plain Python and DuckDB."""

from splitline.plans import cleaning_sql, feeds_sql
from splitline.sources.schemas import RESULT_FIELDS, SPLIT_FIELDS
from tests.support import pages
from tests.support.compare import read_table, to_records, run_sql


def get_latest_records(rows, sort_key) -> dict[tuple[int, str], dict]:
    return {(row["edition_id"], row["idp"]): row for row in sorted(rows, key=sort_key)}


def get_latest_scrapes(rows) -> dict[tuple[int, str], dict]:
    return get_latest_records(rows, lambda row: (row["scraped_at"], -row["batch_no"]))


def get_latest_page_records(data_dir: str) -> tuple[dict, dict]:
    """Return the latest list entry and detail page record for each runner."""
    fetch_times = {
        row["page_id"]: row["fetched_at"] for row in read_table(data_dir, "list_pages")
    }
    entries = pages.result_feed(data_dir)
    details = (row for row in pages.parse_detail_pages(data_dir) if row["idp"])
    return (
        get_latest_records(
            entries,
            lambda row: (fetch_times[row["page_id"]], row["page_id"], row["entry_no"]),
        ),
        get_latest_records(details, lambda row: (row["fetched_at"], row["page_id"])),
    )


def scraped_runners(data_dir: str) -> list[dict]:
    def merge_runner_records(key: tuple[int, str]) -> dict:
        entry = entries.get(key, {})
        detail = details.get(key, {})
        row = {
            "edition_id": key[0],
            "idp": key[1],
            "list_page_id": entry.get("page_id"),
        }
        row |= {"detail_page_id": detail.get("page_id")} | {
            name: entry.get(name) for name in RESULT_FIELDS
        }
        return row | {
            name: detail.get(name) for name in SPLIT_FIELDS if row.get(name) is None
        }

    entries, details = get_latest_page_records(data_dir)
    return list(map(merge_runner_records, entries.keys() | details.keys()))


def assemble_and_clean(make_tables, editions, results, splits):
    """Return the raw and cleaned runners. Each raw runner's row_id is its index in the list."""
    raw_runners = to_records(
        run_sql(
            feeds_sql.RAW_RUNNERS,
            make_tables(result_rows=list(results), split_rows=list(splits)),
        )
    )
    raw_runners = [
        row | {"row_id": row_id}
        for row_id, row in enumerate(sorted(raw_runners, key=lambda row: row["idp"]))
    ]
    return raw_runners, run_sql(
        cleaning_sql.CLEAN_RUNNERS,
        make_tables(editions=editions, raw_runners=raw_runners),
    )
