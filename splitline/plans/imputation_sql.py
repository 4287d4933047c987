"""DuckDB SQL reference implementations of the imputation jobs, using a brute-force nearest-neighbour search."""

from splitline.course import PACE_COLUMNS, SPLITS
from splitline.plans.cleaning_sql import invalid_splits_sql
from splitline.plans.shared_sql import (
    round_half_even,
    per_column,
    per_split,
    robust_scale,
    runner_type,
)


def _pace_and_speed(split_key: str, condition: str, pace: str) -> str:
    speed = round_half_even(f"3600 / nullif({round_half_even(pace)}, 0)", 2)
    return f"""if({condition}, {round_half_even(pace)}::INT, {split_key}_pace) AS {split_key}_pace,
               if({condition}, {speed}, {split_key}_speed) AS {split_key}_speed"""


_TIME_AT_20K = round_half_even("k_half_time - k_half_pace * 1.0975::DOUBLE")
_REPAIRED_RUNNERS = f"""
SELECT * REPLACE (
    if(derived, {_TIME_AT_20K}::INT, k_20_time) AS k_20_time,
    {_pace_and_speed("k_20", "derived", f"({_TIME_AT_20K} - k_15_time) / 5")},
    {_pace_and_speed("k_35", "race = 'dunmarsh'", "(k_35_time - k_30_time) / 5")},
    {_pace_and_speed("k_40", "race = 'dunmarsh' AND race_year >= 2022", "(k_40_time - k_35_time) / 5")},
    {_pace_and_speed("k_finish", "race = 'dunmarsh'", "(k_finish_time - k_40_time) / 2.195::DOUBLE")})
FROM (SELECT t.*, race, race_year, race = 'fenwarra' AND k_15_time + k_half_time IS NOT NULL AS derived
      FROM typed_runners t JOIN editions USING (edition_id))"""


def _knn_fills(table: str) -> str:
    scale = "coalesce(nullif(quantile_cont({key}_pace, 0.75) - quantile_cont({key}_pace, 0.25), 0), 1) AS {key}_scale"
    squared_distance = per_split(
        "coalesce(pow((a.{key}_pace - b.{key}_pace) / {key}_scale, 2), 0)", " + "
    )
    shared_pace_count = per_split(
        "(a.{key}_pace + b.{key}_pace IS NOT NULL)::INT", " + "
    )
    return f"""
    WITH scales AS (
        SELECT edition_id, count(DISTINCT gender) + count(DISTINCT age_cat) AS c, {per_split(scale)}
        FROM {table} GROUP BY edition_id),
    pairs AS (
        SELECT a.row_id, b.row_id AS donor_id,
               round(({squared_distance} + 2 * (a.gender != b.gender)::INT + 2 * (a.age_cat != b.age_cat)::INT)
                     / ({shared_pace_count} + c), 9) AS distance,
               unnest([{per_split("{no}")}]) AS split_no,
               unnest([{per_split("if(a.{key}_pace IS NULL, b.{key}_pace, NULL)")}]) AS offered
        FROM {table} a JOIN {table} b USING (edition_id) JOIN scales USING (edition_id)
        WHERE {per_split("a.{key}_pace IS NULL", " OR ")}),
    nearest AS (
        SELECT * FROM pairs WHERE offered IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY row_id, split_no ORDER BY distance, donor_id) <= 5)
    SELECT row_id, split_no, avg(offered) AS pace, count(*)::INT AS n_donors FROM nearest GROUP BY ALL"""


def _apply_fills(source_query: str) -> str:
    """Build SQL that applies the imputed pace in each split's ``<key>_fill`` column and selects the valid runners."""
    query = source_query
    for split in SPLITS:
        is_missing = "coalesce({key}_time, {key}_pace, {key}_speed) IS NULL"
        pace = "coalesce({key}_pace, {key}_fill)"
        template = f"""if({is_missing}, {{before}} + {pace} * {{km}}, {{key}}_time) AS {{key}}_time, {pace} AS {{key}}_pace,
                   if({is_missing}, 3600 / nullif({pace}, 0), {{key}}_speed) AS {{key}}_speed"""
        query = (
            f"SELECT * REPLACE ({per_split(template, splits=[split])}) FROM ({query})"
        )
    rounded_columns = per_split(
        f"{round_half_even('{key}_time')}::INT AS {{key}}_time, {round_half_even('{key}_pace')}::INT AS {{key}}_pace, {{key}}_speed"
    )
    return f"""
    WITH completed AS MATERIALIZED (
        SELECT row_id, edition_id, idp, age_cat, gender, race_state, last_split, {rounded_columns} FROM ({query}))
    SELECT * FROM completed ANTI JOIN ({invalid_splits_sql("completed")}) USING (row_id)"""


DERIVED_20K = f"SELECT row_id, derived, k_20_time, k_20_pace, k_20_speed FROM ({_REPAIRED_RUNNERS}) WHERE race = 'fenwarra'"

LATE_PACES = f"""
SELECT row_id, k_35_pace, k_35_speed, k_40_pace, k_40_speed, k_finish_pace, k_finish_speed
FROM ({_REPAIRED_RUNNERS}) WHERE race = 'dunmarsh'"""

ENCODED_RUNNERS = f"""
WITH genders AS (
    SELECT edition_id, list(gender ORDER BY first_row) AS genders
    FROM (SELECT edition_id, gender, min(row_id) AS first_row FROM typed_runners GROUP BY ALL) GROUP BY ALL),
classes AS (
    SELECT edition_id, list(age_cat ORDER BY first_row) AS classes
    FROM (SELECT edition_id, age_cat, min(row_id) AS first_row FROM typed_runners GROUP BY ALL) GROUP BY ALL)
SELECT row_id, edition_id, {per_column(robust_scale("PARTITION BY edition_id"), PACE_COLUMNS)},
       [(g = gender)::INT FOR g IN genders] || [(c = age_cat)::INT FOR c IN classes] AS indicators
FROM typed_runners JOIN genders USING (edition_id) JOIN classes USING (edition_id)"""

KNN_FILLS = _knn_fills("typed_runners")

COMPLETED_BY_MEDIANS = _apply_fills(
    f"""SELECT *, {per_split("median({key}_pace::DOUBLE) OVER (PARTITION BY edition_id) AS {key}_fill")}
    FROM typed_runners"""
)

COMPLETED_BY_KNN = _apply_fills(f"""WITH repaired AS MATERIALIZED ({_REPAIRED_RUNNERS})
    SELECT * FROM repaired LEFT JOIN (
        SELECT row_id, {per_split("max(pace) FILTER (split_no = {no}) AS {key}_fill")}
        FROM ({_knn_fills("repaired")}) GROUP BY row_id) USING (row_id)""")

IMPUTER_DISAGREEMENT = f"""
WITH firsts AS (
    SELECT edition_id, idp, imputer, k_finish_time AS finish FROM filled_runners
    WHERE race_state = 'Started' AND k_finish_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY edition_id, imputer, idp ORDER BY row_id) = 1),
pairs AS (
    SELECT edition_id, i.finish AS a, k.finish AS b
    FROM (FROM firsts WHERE imputer = 'iter') i FULL JOIN (FROM firsts WHERE imputer = 'knn') k USING (edition_id, idp))
SELECT edition_id, count(a - b) AS n_both, count(*) FILTER (b IS NULL) AS n_iter_only,
       count(*) FILTER (a IS NULL) AS n_knn_only, avg(a - b) AS mean_diff, avg(abs(a - b)) AS mean_abs_diff,
       max(abs(a - b)) AS max_abs_diff,
       count(a - b) FILTER ({runner_type("a")} != {runner_type("b")}) AS n_type_changes
FROM pairs GROUP BY edition_id"""
