"""DuckDB SQL equivalents of the scaling jobs."""

from splitline.course import DNF_COLUMNS, PACE_COLUMNS, WEATHER_COLUMNS
from splitline.plans.publishing_sql import MODEL_ROWS
from splitline.plans.shared_sql import per_column, robust_scale

SCALED_PACES = f"""
SELECT row_id, imputer, {per_column(robust_scale("", counted="imputer = 'iter'"), PACE_COLUMNS)} FROM filled_runners"""

_STANDARD_SCALE = """if(min({name}) OVER () = max({name}) OVER (), 0,
                        ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER ()) AS {name}"""
_CATEGORIES = ("age_cat", "gender", "runner_type")

TRANSFORMED_COLUMNS = f"""
WITH model_rows AS MATERIALIZED ({MODEL_ROWS}),
categories AS (SELECT {per_column("list(DISTINCT {name} ORDER BY {name}) AS all_{name}", _CATEGORIES)} FROM model_rows)
SELECT row_id, {per_column(robust_scale(""))}, {per_column(_STANDARD_SCALE, (*WEATHER_COLUMNS, *DNF_COLUMNS))},
       {per_column("[(v = {name})::INT FOR v IN all_{name}]", _CATEGORIES, " || ")} AS indicators
FROM model_rows, categories"""
