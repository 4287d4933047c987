"""DuckDB reference queries for the cleaning and validation jobs."""

from splitline.course import SPLITS
from splitline.plans.shared_sql import (
    SPLIT_COLUMN_LIST,
    unpivot_by_split,
    round_half_even,
    per_column,
    per_split,
)
from splitline.sources.schemas import TABLES


def _parse_seconds_sql(time_expr: str) -> str:
    digits_pattern = "[0-9][0-9]?[0-9]?[0-9]?"
    hours, minutes, seconds = (
        f"try_cast(split_part(split_part({time_expr}, '.', 1), ':', {i}) AS INT)"
        for i in (1, 2, 3)
    )
    return f"""if(regexp_full_match({time_expr}, '{digits_pattern}:{digits_pattern}:{digits_pattern}([.][0-9]+)?'),
                  ({hours} * 3600 + {minutes} * 60 + {seconds}) % 86400, NULL)"""


_BLANK_COUNT = per_column(
    "({name} IS NULL OR {name} = '' OR regexp_matches({name}, '[-'' ]'))::INT",
    separator=" + ",
)
_PARSED_CELLS = per_split(f"""{_parse_seconds_sql("{key}_time")} AS {{key}}_time,
    {_parse_seconds_sql("if(length({key}_pace) = 5, '00:' || {key}_pace, {key}_pace)")} AS {{key}}_pace,
    if(regexp_full_match({{key}}_speed, '[+0-9.eE]+') AND isfinite(try_cast({{key}}_speed AS DOUBLE)),
       try_cast({{key}}_speed AS DOUBLE), NULL) AS {{key}}_speed""")
_FROM_MILES = per_split(
    f"""{round_half_even("{key}_pace / 1.609::DOUBLE")}::INT AS {{key}}_pace,
        {round_half_even("{key}_speed * 1.60934::DOUBLE", 2)} AS {{key}}_speed"""
)
_LATEST_SPLIT = f"""CASE greatest({per_split("{key}_time")}) {per_split("WHEN {key}_time THEN '{label}'", " ")} END"""
_SPLITS_EXCEPT_20K = [split for split in SPLITS if split.key != "k_20"]


def _any_split_matches_sql(condition: str) -> str:
    template = f"({condition})"
    return f"if(race = 'fenwarra', {per_split(template, ' OR ', _SPLITS_EXCEPT_20K)}, {per_split(template, ' OR ')})"


def parsed_runners_sql(raw_table: str) -> str:
    return f"SELECT * REPLACE ({_PARSED_CELLS}), {_BLANK_COUNT} AS n_blank FROM {raw_table}"


def flagged_runners_sql(raw_table: str) -> str:
    """Build a query that standardises raw runners and adds each row's cleaning ``outcome``."""
    return rf"""
    WITH parsed AS MATERIALIZED (
        SELECT p.*, race, race_year FROM ({parsed_runners_sql(raw_table)}) p LEFT JOIN editions USING (edition_id)),
    metric AS MATERIALIZED (
        SELECT * REPLACE ({_FROM_MILES}) FROM parsed WHERE race IN ('dunmarsh', 'fenwarra')
        UNION ALL SELECT * FROM parsed WHERE (race IN ('dunmarsh', 'fenwarra')) IS NOT TRUE),
    derived AS MATERIALIZED (
        SELECT *, {_LATEST_SPLIT} AS latest,
            if(regexp_full_match(yob, '[0-9][0-9]?'), try_cast(yob AS INT), NULL) AS short_year,
            race_year - short_year - if(short_year <= race_year % 100, 2000, 1900) AS years,
            regexp_extract(age_cat, '[ _\pL\pN][0-9][0-9][ :]|H[\s\pZ]1') AS found,
            CASE length(found) WHEN 4 THEN found[2:3] WHEN 3 THEN '20' ELSE age_cat END AS code
        FROM metric),
    labelled AS MATERIALIZED (
        SELECT *,
            CASE WHEN race = 'brunhaven' THEN CASE
                    WHEN code IN ('20', '30', '35', 'U20', 'JA') THEN '18-39'
                    WHEN code IN ('40', '45', '50', '55', '60', '65') THEN code || '-' || (try_cast(code AS INT) + 4)
                    WHEN code IN ('70', '75', '80', '85') THEN '70+' ELSE code END
                WHEN race = 'corvik' THEN CASE WHEN years < 40 THEN '18-39' WHEN years >= 70 THEN '70+'
                    ELSE (years // 5 * 5) || '-' || (years // 5 * 5 + 4) END
                WHEN age_cat IN ('70-74', '75-79', '80+') OR race = 'aldmere' AND age_cat IN ('80-84', '85+') THEN '70+'
                WHEN race IN ('eskerlyn', 'fenwarra') AND age_cat IN ('20-24', '25-29', '30-34', '35-39') THEN '18-39'
                ELSE age_cat END AS new_age,
            CASE race WHEN 'aldmere' THEN race_state
                WHEN 'dunmarsh' THEN if(race_state IN ('Did Not Finish', 'Did not finish'), 'Started',
                                        upper(race_state[1]) || lower(race_state[2:]))
                WHEN 'fenwarra' THEN
                    CASE race_state WHEN 'DNF' THEN 'Started' WHEN 'DQ - Over 6h' THEN 'Finished' ELSE race_state END
                ELSE if(latest = 'Finish', 'Finished', 'Started') END AS new_state,
            CASE race WHEN 'aldmere' THEN last_split
                WHEN 'dunmarsh' THEN CASE WHEN last_split IN ('20 Miles', '21 Miles') THEN '30K'
                    WHEN last_split IN ('23 Miles', '24 Miles') THEN '35K'
                    WHEN last_split = '25.2 Miles' THEN '40K' ELSE last_split END
                ELSE latest END AS new_last_split
        FROM derived)
    SELECT * REPLACE (new_age AS age_cat, new_state AS race_state, new_last_split AS last_split),
        CASE WHEN (race IN ('aldmere', 'brunhaven', 'corvik', 'dunmarsh', 'eskerlyn', 'fenwarra')) IS NOT TRUE
                THEN 'unknown_race'
            WHEN race = 'aldmere' AND l.race_state = 'Not Started' OR race = 'dunmarsh' AND l.race_state = 'not started'
                THEN 'not_started'
            WHEN n_blank = 30 THEN 'no_splits'
            WHEN if(race = 'corvik', years IS NULL, l.age_cat IS NULL) THEN 'no_age'
            WHEN gender IS NULL THEN 'no_gender'
            WHEN race = 'fenwarra' AND l.age_cat IN ('12-15', '16-19', 'Elites') THEN 'bad_age'
            WHEN race = 'fenwarra' AND l.race_state IN ('Other', 'DQ - No Reason Was Given',
                'DQ - SWITCH from HALF to MARA', 'DQ - missing split') THEN 'bad_state'
            WHEN new_state = 'Finished' AND (race IN ('aldmere', 'dunmarsh') AND l.last_split IS NULL
                OR {_any_split_matches_sql("{key}_time + {key}_pace + {key}_speed IS NULL")}) THEN 'incomplete_finisher'
            WHEN {_any_split_matches_sql("{key}_time IS NOT NULL AND {key}_pace IS NULL AND {key}_speed IS NULL")} THEN 'time_only'
            WHEN race = 'corvik' AND years < 18 THEN 'minor'
            WHEN race = 'eskerlyn' AND l.age_cat IN ('W-15', 'M-15', '19 and under') THEN 'bad_age'
            WHEN greatest({per_split("{key}_speed")}) > 24 THEN 'overspeed'
            ELSE 'kept' END AS outcome
    FROM labelled l"""


def _clean_race_sql(race: str) -> str:
    return f"SELECT * EXCLUDE (race, race_year) FROM ({CLEAN_RUNNERS}) WHERE race = '{race}'"


PARSED_CELLS = f"SELECT row_id, n_blank, {SPLIT_COLUMN_LIST} FROM ({parsed_runners_sql('raw_runners')})"

CLEAN_RUNNERS = f"""
SELECT row_id, edition_id, race, race_year, idp, age_cat, gender, race_state, last_split, {SPLIT_COLUMN_LIST}
FROM ({flagged_runners_sql("raw_runners")}) WHERE outcome = 'kept'"""

CLEAN_ALDMERE = _clean_race_sql("aldmere")
CLEAN_BRUNHAVEN = _clean_race_sql("brunhaven")
CLEAN_CORVIK = _clean_race_sql("corvik")
CLEAN_DUNMARSH = _clean_race_sql("dunmarsh")
CLEAN_ESKERLYN = _clean_race_sql("eskerlyn")
CLEAN_FENWARRA = _clean_race_sql("fenwarra")

FUNNEL = f"""
SELECT edition_id, outcome, count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER (PARTITION BY edition_id) AS pct
FROM ({flagged_runners_sql("raw_runners")}) GROUP BY edition_id, outcome"""

DROPPED_RUNNERS = f"""
SELECT r.* EXCLUDE ({SPLIT_COLUMN_LIST}), race, race_year, {SPLIT_COLUMN_LIST}, outcome AS reason
FROM raw_runners r JOIN (SELECT row_id, race, race_year, outcome FROM ({flagged_runners_sql("raw_runners")})) USING (row_id)
WHERE outcome != 'kept'"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, edition_id, '{field.name}' AS column_name,
               '{field.dataType.simpleString()}' AS data_type, count(*) AS n_rows, count({field.name}) AS n_non_null,
               count(*) FILTER ({field.name} IS NULL) AS n_null
        FROM {table} GROUP BY edition_id"""
    for table in ("result_rows", "split_rows", "raw_runners")
    for field in TABLES[table]
    if field.name != "edition_id"
)

LABEL_SPELLINGS = """
WITH labels AS (
    SELECT race, edition_id, unnest(['age_cat', 'gender', 'race_state', 'last_split']) AS column_name,
           unnest([age_cat, gender, race_state, last_split]) AS raw_value
    FROM raw_runners JOIN editions USING (edition_id))
SELECT race, column_name,
       row_number() OVER (PARTITION BY race, column_name ORDER BY count(*) DESC, raw_value NULLS LAST)::INT AS place,
       raw_value, count(*) AS n_rows, count(DISTINCT edition_id) AS n_editions
FROM labels GROUP BY race, column_name, raw_value"""

FIRST_AND_LAST_BIBS = """
WITH marked AS (
    SELECT *, bool_and(regexp_full_match(run_no, '[0-9]{1,18}')) OVER edition AS is_numeric, count(*) OVER edition AS n
    FROM raw_runners WINDOW edition AS (PARTITION BY edition_id))
SELECT edition_id,
       row_number() OVER (PARTITION BY edition_id ORDER BY if(is_numeric, try_cast(run_no AS BIGINT), NULL) NULLS LAST,
                          if(is_numeric, NULL, run_no) NULLS LAST, row_id) AS place,
       row_id, run_no, idp
FROM marked QUALIFY place <= 5 OR place > n - 5"""

FINISH_TIME_PROBLEMS = f"""
WITH finishes AS (
    SELECT *, {_parse_seconds_sql("finish")} AS list_finish, k_finish_time AS split_finish FROM ({parsed_runners_sql("raw_runners")}))
SELECT row_id, edition_id,
       CASE WHEN list_finish IS NOT NULL AND split_finish IS NULL THEN 'list_only'
            WHEN list_finish IS NULL AND split_finish IS NOT NULL THEN 'splits_only'
            WHEN abs(list_finish - split_finish) > 5 THEN 'times_differ'
            WHEN {per_split("{key}_time >= split_finish", " OR ", SPLITS[:-1])} THEN 'not_greatest' END AS problem,
       list_finish, split_finish
FROM finishes WHERE problem IS NOT NULL"""

EDITION_CHECKS = """
WITH found AS (
    SELECT edition_id, list(DISTINCT age_cat ORDER BY age_cat) AS classes,
           ['18-39', '40-44', '45-49', '50-54', '55-59', '60-64', '65-69', '70+'] AS standard,
           count(age_cat) AS n_age_cat, count(gender) AS n_gender, count(race_state) AS n_race_state,
           count(last_split) AS n_last_split
    FROM typed_runners GROUP BY edition_id)
SELECT edition_id, [name FOR name IN standard IF name NOT IN classes] AS missing_classes,
       [name FOR name IN classes IF name NOT IN standard] AS extra_classes,
       n_age_cat, n_gender, n_race_state, n_last_split,
       classes = standard AND n_age_cat = n_gender AND n_gender = n_race_state AND n_gender = n_last_split AS is_valid
FROM found"""

MISSING_SPLITS = f"""
WITH gaps AS (
    SELECT edition_id, split_no, (time IS NULL)::INT + (pace IS NULL)::INT + (speed IS NULL)::INT AS n_nulls,
           max(n_nulls) OVER (PARTITION BY row_id) = 3 AS is_affected
    FROM {unpivot_by_split("typed_runners")})
SELECT edition_id, split_no, count(*) FILTER (n_nulls = 3) AS n_missing,
       count(*) FILTER (n_nulls IN (1, 2)) AS n_partial,
       count(*) FILTER (is_affected) AS n_affected, count(*) AS n_rows
FROM gaps GROUP BY ALL"""


def invalid_splits_sql(runners_table: str) -> str:
    return f"""
    SELECT row_id, split_no, time - time_before AS elapsed, {round_half_even("pace * km")}::INT AS expected,
           coalesce(abs(elapsed - expected) > 5, false) AS pace_mismatch,
           coalesce(elapsed <= 0, false) AS not_increasing
    FROM {unpivot_by_split(runners_table)} WHERE split_no > 1 AND (pace_mismatch OR not_increasing)"""


INVALID_SPLITS = invalid_splits_sql("typed_runners")

LOSSES_BY_STATE = f"""
SELECT edition_id, race_state, count(*) AS n_rows, count(bad.row_id) AS n_dropped, n_rows - n_dropped AS n_kept
FROM typed_runners LEFT JOIN (SELECT DISTINCT row_id FROM ({INVALID_SPLITS})) bad USING (row_id)
GROUP BY edition_id, race_state"""

SEGMENT_TIMES = f"SELECT row_id, {per_split('{key}_time - {before} AS {key}_segment')} FROM typed_runners"
