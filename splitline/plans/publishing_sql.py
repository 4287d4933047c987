"""DuckDB SQL reference implementations of the publishing jobs."""

from splitline.course import INTERMEDIATE_SPLITS, LABEL_COLUMNS, WEATHER_COLUMNS
from splitline.plans.shared_sql import per_column, percent, runner_type
from splitline.sources.schemas import EXTENDED_RUNNERS as _EXTENDED_SCHEMA

EDITION_WEATHER = f"""(
    SELECT edition_id, {", ".join(WEATHER_COLUMNS)} FROM editions JOIN race_weather USING (race, race_year)
    QUALIFY row_number() OVER (PARTITION BY edition_id ORDER BY weather_id) = 1)"""

_DNF_PCT_TEMPLATE = percent(
    "count(*) FILTER (race_state = 'Started' AND lower(last_split) = '{name}') OVER data_set",
    "count(*) FILTER (race_state = 'Started') OVER data_set",
)
EXTENDED_RUNNERS = f"""
SELECT f.*, {", ".join(WEATHER_COLUMNS)}, {runner_type("k_finish_time")} AS runner_type,
       {per_column(_DNF_PCT_TEMPLATE + " AS dnf_pct_{name}", [split.label.lower() for split in INTERMEDIATE_SPLITS])}
FROM filled_runners f JOIN {EDITION_WEATHER} USING (edition_id)
WINDOW data_set AS (PARTITION BY edition_id, imputer)"""

_NULL_COUNT = per_column("({name} IS NULL)::INT", _EXTENDED_SCHEMA.names, " + ")
MODEL_ROWS = (
    f"SELECT * FROM ({EXTENDED_RUNNERS}) WHERE imputer = 'iter' AND {_NULL_COUNT} = 0"
)

PUBLICATION_STATUS = f"""
WITH sizes AS (
    SELECT edition_id, count(*) FILTER (imputer = 'iter') AS iter_rows, count(*) FILTER (imputer = 'knn') AS knn_rows
    FROM filled_runners JOIN editions USING (edition_id) GROUP BY ALL),
gaps AS (
    SELECT edition_id, sum({_NULL_COUNT}) FILTER (imputer = 'iter')::BIGINT AS iter_nulls,
           sum({_NULL_COUNT}) FILTER (imputer = 'knn')::BIGINT AS knn_nulls
    FROM ({EXTENDED_RUNNERS}) GROUP BY edition_id HAVING iter_nulls + knn_nulls IS NOT NULL)
SELECT edition_id,
       CASE WHEN iter_rows = 0 OR knn_rows = 0 THEN 'unpaired' WHEN iter_nulls IS NULL THEN 'no_weather'
            WHEN iter_nulls + knn_nulls > 0 THEN 'has_nulls' ELSE 'published' END AS status,
       iter_rows, knn_rows, iter_nulls, knn_nulls
FROM sizes LEFT JOIN gaps USING (edition_id)"""

PAIRED_RUNNERS = """
SELECT f.*, race, race_year FROM filled_runners f JOIN editions USING (edition_id)
WHERE imputer IN ('iter', 'knn') QUALIFY count(DISTINCT imputer) OVER (PARTITION BY edition_id) = 2"""

EXPORTED_RUNNERS = f"""
SELECT f.* REPLACE ({per_column("nullif({name}, '') AS {name}", ("idp", *LABEL_COLUMNS))}), race, race_year
FROM filled_runners f JOIN editions USING (edition_id) WHERE imputer IN ('iter', 'knn')"""

PUBLISHED_RUNNERS = f"""
SELECT x.*, race, race_year FROM ({EXTENDED_RUNNERS}) x JOIN editions USING (edition_id)
WHERE imputer = 'iter' AND edition_id IN (SELECT edition_id FROM ({PUBLICATION_STATUS}) WHERE status = 'published')"""
