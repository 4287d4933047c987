"""The thirty split columns packed into three arrays: ``times``, ``paces`` and ``speeds``.

Applying an expression once over an array keeps query plans small. Repeating it over thirty columns
makes codegen produce methods that are too large for the JVM to compile.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import forall, size, transform

from splitline.course import MEASURE_COLUMNS, SPLIT_COLUMNS, SPLITS
from splitline.functions import cells
from splitline.functions.sql_text import sql_array

_PARSERS = {
    "time": cells.time_seconds,
    "pace": cells.pace_seconds,
    "speed": cells.speed_value,
}

UNPACK_EXPRS = tuple(
    f"{measure}s[{split.number - 1}] AS {split.key}_{measure}"
    for split in SPLITS
    for measure in MEASURE_COLUMNS
)


def with_parsed_splits(raw_df: DataFrame) -> DataFrame:
    """Add the three arrays, parsed from the raw string columns. Units are not converted."""
    return raw_df.withColumns(
        {
            f"{measure}s": transform(sql_array(MEASURE_COLUMNS[measure]), parse)
            for measure, parse in _PARSERS.items()
        }
    )


def blank_cell_count() -> Column:
    return size(F.filter(sql_array(SPLIT_COLUMNS), cells.is_blank))


def all_cells_blank() -> Column:
    return forall(sql_array(SPLIT_COLUMNS), cells.is_blank)
