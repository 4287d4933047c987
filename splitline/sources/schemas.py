"""Explicit schemas for the input tables and for output tables that jobs read back. Schemas are never inferred."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from splitline.course import (
    DNF_COLUMNS,
    LABEL_COLUMNS,
    SPEED_COLUMNS,
    SPLIT_COLUMNS,
    SPLIT_KEYS,
    WEATHER_COLUMNS,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampType()

RUNNER_KEY = ("edition_id", "idp")
RESULT_FIELDS = ("run_no", "age_cat", "gender", "half", "finish")
SPLIT_FIELDS = ("race_state", "last_split", "age_cat", "yob", *SPLIT_KEYS)
RAW_FIELDS = (*RESULT_FIELDS, "race_state", "last_split", "yob", *SPLIT_COLUMNS)


def _of(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _build_schema(*field_groups: list[StructField]) -> StructType:
    return StructType([field for group in field_groups for field in group])


_RACE_AND_YEAR_FIELDS = _of(_TEXT, "race") + _of(_INT, "race_year")
_DELIVERY_FIELDS = _of(_TIME, "scraped_at") + _of(_INT, "batch_no")
_TYPED_SPLIT_FIELDS = [
    StructField(name, _DOUBLE if name in SPEED_COLUMNS else _INT)
    for name in SPLIT_COLUMNS
]
_PREDICTION_FIELDS = (
    _of(_LONG, "row_id") + _of(_TEXT, "model_name", "fold") + _of(_LONG, "edition_id")
)

EDITIONS = _build_schema(
    _of(_LONG, "edition_id"),
    _RACE_AND_YEAR_FIELDS,
    _of(_TEXT, "event_code"),
    _of(_INT, "page_size"),
    _of(
        _TEXT,
        "list_url",
        "detail_url",
        "list_layout",
        "run_no_at",
        "age_cat_at",
        "half_at",
        "finish_at",
    ),
    _of(_INT, "header_rows"),
    _of(_TEXT, "split_match", "split_cells", "state_from"),
)
RACE_WEATHER = _build_schema(
    _of(_LONG, "weather_id"), _RACE_AND_YEAR_FIELDS, _of(_DOUBLE, *WEATHER_COLUMNS)
)
PAGES = _build_schema(
    _of(_LONG, "page_id", "edition_id"),
    _of(_TEXT, "url"),
    _of(_TIME, "fetched_at"),
    _of(_INT, "http_status"),
    _of(_TEXT, "html"),
)
RESULT_FILES = _build_schema(
    _of(_LONG, "file_id", "edition_id"),
    _of(_TEXT, "file_path"),
    _of(_TIME, "written_at"),
    _of(_TEXT, "csv_text"),
)
RESULT_ROWS = _build_schema(
    _of(_LONG, "edition_id"), _of(_TEXT, "idp", *RESULT_FIELDS), _DELIVERY_FIELDS
)
SPLIT_ROWS = _build_schema(
    _of(_LONG, "edition_id"), _of(_TEXT, "idp", *SPLIT_FIELDS), _DELIVERY_FIELDS
)
RAW_RUNNERS = _build_schema(
    _of(_LONG, "row_id", "edition_id"), _of(_TEXT, "idp", *RAW_FIELDS)
)
TYPED_RUNNERS = _build_schema(
    _of(_LONG, "row_id", "edition_id"),
    _of(_TEXT, "idp", *LABEL_COLUMNS),
    _TYPED_SPLIT_FIELDS,
)
FILLED_RUNNERS = _build_schema(
    _of(_LONG, "row_id", "edition_id"),
    _of(_TEXT, "imputer", "idp", *LABEL_COLUMNS),
    _TYPED_SPLIT_FIELDS,
)
EXTENDED_RUNNERS = _build_schema(
    FILLED_RUNNERS.fields,
    _of(_DOUBLE, *WEATHER_COLUMNS),
    _of(_TEXT, "runner_type"),
    _of(_DOUBLE, *DNF_COLUMNS),
)
LOSSES_BY_STATE = _build_schema(
    _of(_LONG, "edition_id"),
    _of(_TEXT, "race_state"),
    _of(_LONG, "n_rows", "n_dropped", "n_kept", "n_nulls_left"),
)
PUBLICATION_STATUS = _build_schema(
    _of(_LONG, "edition_id"),
    _of(_TEXT, "status"),
    _of(_LONG, "iter_rows", "knn_rows", "iter_nulls", "knn_nulls"),
)
DROPOUT_SCORES = _build_schema(
    _PREDICTION_FIELDS, _of(_INT, "label"), _of(_DOUBLE, "score")
)
FINISH_SCORES = _build_schema(_PREDICTION_FIELDS, _of(_DOUBLE, "y_true", "y_pred"))

TABLES = {
    "editions": EDITIONS,
    "race_weather": RACE_WEATHER,
    "list_pages": PAGES,
    "detail_pages": PAGES,
    "result_files": RESULT_FILES,
    "result_rows": RESULT_ROWS,
    "split_rows": SPLIT_ROWS,
    "raw_runners": RAW_RUNNERS,
    "typed_runners": TYPED_RUNNERS,
    "filled_runners": FILLED_RUNNERS,
    "dropout_scores": DROPOUT_SCORES,
    "finish_scores": FINISH_SCORES,
}


def with_race_and_year(schema: StructType) -> StructType:
    """Return the schema with the ``race`` and ``race_year`` partition columns appended."""
    return _build_schema(schema.fields, _RACE_AND_YEAR_FIELDS)


def without(schema: StructType, *names: str) -> StructType:
    """Return the schema without the named fields."""
    return StructType([field for field in schema if field.name not in names])
