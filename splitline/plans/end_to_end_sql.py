"""DuckDB SQL equivalent of the segment report built from the raw feeds."""

from splitline.plans.cleaning_sql import flagged_runners_sql
from splitline.plans.feeds_sql import RAW_RUNNERS
from splitline.plans.shared_sql import unpivot_by_split

SEGMENT_TIMES_BY_GENDER = f"""
WITH assembled AS MATERIALIZED ({RAW_RUNNERS}),
clean AS MATERIALIZED (SELECT * FROM ({flagged_runners_sql("assembled")}) WHERE outcome = 'kept')
SELECT gender, split_no, count(time) AS n_times, avg(time) AS mean_time,
       mean_time - lag(mean_time, 1, 0) OVER (PARTITION BY gender ORDER BY split_no) AS segment_time
FROM {unpivot_by_split("clean")} GROUP BY gender, split_no"""
