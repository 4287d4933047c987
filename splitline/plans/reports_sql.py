"""DuckDB SQL reference implementations of the reports that produce exact results."""

from splitline.course import SPLIT_COLUMNS, WEATHER_COLUMNS
from splitline.plans.publishing_sql import EDITION_WEATHER
from splitline.plans.shared_sql import (
    COURSE_SPLITS,
    unpivot_by_column,
    unpivot_by_split,
    histograms,
    percent,
    runner_type,
)

_CATEGORISED_CTE = f"""categorised AS MATERIALIZED (
    SELECT *, unnest(['gender', 'age_cat', 'runner_type']) AS category,
           unnest([gender, age_cat, {runner_type("k_finish_time")}]) AS category_value
    FROM filled_runners)"""


def _trend(table: str, group_keys: str) -> str:
    return f"""
    SELECT {group_keys}, split_no, avg(time) AS mean_time,
           mean_time - lag(mean_time, 1, 0) OVER (PARTITION BY {group_keys} ORDER BY split_no) AS segment_time,
           avg(pace) AS mean_pace, avg(speed) AS mean_speed
    FROM {unpivot_by_split(table)} GROUP BY {group_keys}, split_no"""


def _category_counts(condition: str) -> str:
    return f"""
    WITH {_CATEGORISED_CTE}
    SELECT imputer, category, category_value, count(*) AS n_runners,
           row_number() OVER (PARTITION BY imputer, category ORDER BY count(*) DESC, category_value)::INT AS place
    FROM categorised WHERE {condition} GROUP BY imputer, category, category_value"""


def dnf_percentages(table: str) -> str:
    return f"""
    SELECT edition_id, split_no,
           count(*) FILTER (race_state = 'Started' AND lower(last_split) = lower(label)) AS n_dropouts,
           {percent("n_dropouts", "count(*) FILTER (race_state = 'Started')")} AS dnf_pct
    FROM {table}, {COURSE_SPLITS} WHERE split_no < 10 GROUP BY edition_id, split_no"""


TREND = _trend("filled_runners", "imputer")
TREND_BY_CATEGORY = f"WITH {_CATEGORISED_CTE} {_trend('categorised', 'imputer, category, category_value')}"
RUNNERS_BY_CATEGORY = _category_counts("true")
DROPOUTS_BY_CATEGORY = _category_counts("race_state = 'Started'")
DNF_PERCENTAGES = dnf_percentages("typed_runners")
SPLIT_HISTOGRAMS = histograms(
    unpivot_by_column("filled_runners"), "imputer, column_name", 50
)

SKEWNESS_RANKING = f"""
WITH described AS (
    SELECT imputer, column_name, count(value) AS n,
           CASE WHEN n < 3 THEN NULL WHEN min(value) = max(value) THEN 0 ELSE skewness(value) END AS skewness
    FROM {unpivot_by_column("filled_runners")} GROUP BY imputer, column_name)
SELECT *, row_number() OVER (PARTITION BY imputer ORDER BY skewness DESC NULLS LAST, column_name)::INT AS place
FROM described"""

BOX_SUMMARIES = f"""
WITH cells AS (SELECT edition_id, column_name, value FROM {unpivot_by_column("typed_runners")} WHERE value IS NOT NULL),
boxes AS (
    SELECT edition_id, column_name, count(*) AS n,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2, quantile_cont(value, 0.75) AS q3
    FROM cells GROUP BY ALL),
fenced AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS is_inside
    FROM cells JOIN boxes USING (edition_id, column_name))
SELECT edition_id, column_name, n, q1, q2, q3, least(min(value) FILTER (is_inside), q1) AS whisker_low,
       greatest(max(value) FILTER (is_inside), q3) AS whisker_high, count(*) FILTER (NOT is_inside) AS n_outliers
FROM fenced GROUP BY edition_id, column_name, n, q1, q2, q3"""

SPLIT_CORRELATIONS = f"""
WITH padded AS (SELECT * FROM typed_runners UNION ALL BY NAME SELECT NULL AS row_id),
cells AS MATERIALIZED (
    SELECT row_id, column_name, value, list_position({list(SPLIT_COLUMNS)}, column_name) AS column_no
    FROM {unpivot_by_column("padded")}),
pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
    FROM cells a JOIN cells b ON a.row_id IS NOT DISTINCT FROM b.row_id AND a.column_no < b.column_no)
SELECT column_a, column_b, count(x) AS n, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs GROUP BY ALL"""

DROPOUT_PREVALENCE = """
SELECT race, race_year, gender, age_cat, count(*) AS n_starters, count(*) FILTER (race_state = 'Started') AS n_dropouts,
       100 * n_dropouts / n_starters AS dropout_pct
FROM typed_runners JOIN editions USING (edition_id) WHERE race_state IN ('Started', 'Finished')
GROUP BY CUBE (race, race_year, gender, age_cat) HAVING count(*) > 0"""

DROPOUT_HAZARD = f"""
SELECT split_no,
       CASE WHEN pace <= 1.05 * k_5_pace THEN 'steady' WHEN pace <= 1.2 * k_5_pace THEN 'fading'
            ELSE 'struggling' END AS slowdown,
       count(*) AS n_at_risk,
       count(*) FILTER (race_state = 'Started' AND lower(last_split) = lower(label)) AS n_stopped,
       n_stopped / n_at_risk AS hazard
FROM {unpivot_by_split("typed_runners")} JOIN {COURSE_SPLITS} USING (split_no)
WHERE race_state IN ('Started', 'Finished') AND k_5_pace > 0 AND pace IS NOT NULL AND split_no BETWEEN 2 AND 9
GROUP BY split_no, slowdown"""

WEATHER_EFFECTS = f"""
WITH outcomes AS (
    SELECT edition_id, unnest(['dropout_pct', 'median_finish']) AS outcome,
           unnest([100 * avg((race_state = 'Started')::INT) FILTER (race_state IN ('Started', 'Finished')),
                   median(k_finish_time::DOUBLE) FILTER (race_state = 'Finished')]) AS result
    FROM typed_runners GROUP BY edition_id),
readings AS (
    SELECT edition_id, unnest({list(WEATHER_COLUMNS)}) AS weather_column,
           unnest([{", ".join(WEATHER_COLUMNS)}]) AS reading
    FROM {EDITION_WEATHER}),
pairs AS (
    SELECT *, reading + 0 * result AS x, result + 0 * reading AS y FROM readings JOIN outcomes USING (edition_id))
SELECT weather_column, outcome, count(x) AS n_editions,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation,
       if(min(x) < max(x) AND min(y) < max(y), regr_slope(y, x), NULL) AS slope
FROM (SELECT * FROM unnest({list(WEATHER_COLUMNS)}) w(weather_column),
                    unnest(['dropout_pct', 'median_finish']) o(outcome))
LEFT JOIN pairs USING (weather_column, outcome) GROUP BY ALL"""

STANDINGS = f"""
WITH once AS (FROM typed_runners QUALIFY row_number() OVER (PARTITION BY edition_id, idp ORDER BY row_id) = 1),
ranked AS (
    SELECT edition_id, idp, split_no, time AS split_time,
           rank() OVER (PARTITION BY edition_id, split_no ORDER BY time) AS place,
           rank() OVER (PARTITION BY edition_id, split_no, gender ORDER BY time) AS gender_place,
           rank() OVER (PARTITION BY edition_id, split_no, gender, age_cat ORDER BY time) AS class_place,
           count(*) OVER (PARTITION BY edition_id, split_no) AS n_ranked
    FROM {unpivot_by_split("once")} WHERE time > 0)
SELECT *, lag(place) OVER (PARTITION BY edition_id, idp ORDER BY split_no) - place AS places_gained FROM ranked"""
