"""DuckDB SQL equivalents of the feed jobs."""

from splitline.plans.shared_sql import per_split

_SPLIT_PARTS = r"string_split(replace(regexp_replace(s.{key}, '[\[\]Nne]', '', 'g'), 'o', '-'), ',')"
_PARSED_SPLIT_COLUMNS = per_split(
    f"{_SPLIT_PARTS}[1] AS {{key}}_time, {_SPLIT_PARTS}[2] AS {{key}}_pace, {_SPLIT_PARTS}[3] AS {{key}}_speed"
)

# Raw runner columns, selected from the result feed (alias r) and the split feed (alias s).
RAW_COLUMNS = f"""edition_id, idp, run_no, coalesce(r.age_cat, s.age_cat) AS age_cat, gender, half, finish,
    race_state, last_split, yob, {_PARSED_SPLIT_COLUMNS}"""

RAW_RUNNERS = (
    f"SELECT {RAW_COLUMNS} FROM result_rows r JOIN split_rows s USING (edition_id, idp)"
)

EXPORTED_RESULTS = """
SELECT race, race_year, nullif(idp, '') AS idp, nullif(run_no, '') AS run_no,
       if(race IN ('corvik', 'dunmarsh'), NULL, nullif(age_cat, '')) AS age_cat, nullif(gender, '') AS gender,
       if(race = 'aldmere', nullif(half, ''), NULL) AS half, nullif(finish, '') AS finish
FROM result_rows JOIN editions USING (edition_id)
WHERE race IN ('aldmere', 'brunhaven', 'corvik', 'dunmarsh', 'eskerlyn', 'fenwarra')"""

EXPORTED_SPLITS = f"""
SELECT race, race_year, nullif(idp, '') AS idp, if(race = 'brunhaven', NULL, nullif(race_state, '')) AS race_state,
       if(race IN ('aldmere', 'dunmarsh', 'eskerlyn'), nullif(last_split, ''), NULL) AS last_split,
       if(race = 'dunmarsh', nullif(age_cat, ''), NULL) AS age_cat, if(race = 'corvik', nullif(yob, ''), NULL) AS yob,
       {per_split("if(race = 'fenwarra' AND {no} = 4, NULL, nullif({key}, '')) AS {key}")}
FROM split_rows JOIN editions USING (edition_id)
WHERE race IN ('aldmere', 'brunhaven', 'corvik', 'dunmarsh', 'eskerlyn', 'fenwarra')"""

LATEST_RESULTS = """
SELECT * FROM result_rows
QUALIFY row_number() OVER (PARTITION BY edition_id, idp ORDER BY scraped_at DESC, batch_no) = 1"""

JOIN_AUDIT = """
WITH r AS (SELECT edition_id, idp, count(*) AS a FROM result_rows GROUP BY ALL),
     s AS (SELECT edition_id, idp, count(*) AS b FROM split_rows GROUP BY ALL)
SELECT edition_id, coalesce(sum(a), 0)::BIGINT AS n_result_rows, coalesce(sum(b), 0)::BIGINT AS n_split_rows,
       count(a * b) AS n_matched, count(*) FILTER (b IS NULL) AS n_result_only,
       count(*) FILTER (a IS NULL) AS n_split_only, count(*) FILTER (a + b > 2) AS n_repeated,
       coalesce(sum(a * b), 0)::BIGINT AS n_joined_rows
FROM r FULL JOIN s USING (edition_id, idp) GROUP BY ALL"""
