"""DuckDB reference queries for the streaming jobs' expected output once all input has been processed."""

from splitline.plans.feeds_sql import RAW_COLUMNS
from splitline.plans.reports_sql import dnf_percentages

INTERVAL_JOINED_SCRAPES = f"""
SELECT {RAW_COLUMNS}, r.scraped_at AS result_at, s.scraped_at AS split_at
FROM (SELECT DISTINCT * EXCLUDE (batch_no) FROM result_rows) r
JOIN (SELECT DISTINCT * EXCLUDE (batch_no) FROM split_rows) s USING (edition_id, idp)
WHERE abs(epoch_us(r.scraped_at) - epoch_us(s.scraped_at)) <= 168 * 3600 * 1000000::BIGINT"""

LATEST_SPLIT_ROWS = """
SELECT * EXCLUDE (batch_no), min(scraped_at) OVER runner AS first_scraped_at, count(*) OVER runner AS n_seen
FROM split_rows WINDOW runner AS (PARTITION BY edition_id, idp)
QUALIFY row_number() OVER (runner ORDER BY scraped_at DESC, batch_no) = 1"""

HOURLY_FETCHES = """
SELECT edition_id, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS n_fetches,
       count(*) FILTER (http_status = 200 AND contains(html, '</html>')) AS n_usable,
       count(*) FILTER (http_status = 200) - n_usable AS n_cut_off, count(*) FILTER (http_status = 429) AS n_throttled,
       count(*) FILTER (coalesce(http_status, 0) NOT IN (200, 429)) AS n_failed
FROM detail_pages GROUP BY edition_id, hour_start"""

LATEST_DNF_PERCENTAGES = dnf_percentages(
    "(SELECT * FROM typed_runners QUALIFY row_id = max(row_id) OVER (PARTITION BY edition_id, idp))"
)
