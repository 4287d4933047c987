"""Persist fitted models by name as portable JSON, with their lookup tables stored alongside as Parquet."""

import dataclasses
import logging
import uuid
from typing import TypeVar

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from splitline.operators.hints import with_join_hint
from splitline.sources.files import Journal

log = logging.getLogger(__name__)

Model = TypeVar("Model")


class ModelStore:
    """Saves and loads a `PipelineModel`, or a dataclass of JSON values, lookup tables and nested dataclasses."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def save(self, name: str, model: object) -> None:
        """Save the model, creating the folder if needed. Atomically replaces any previous version once written."""
        self._journal(name).write(
            {"kind": type(model).__name__, "fields": self._stored(name, model)}
        )
        log.info("saved model %r in %s", name, self._folder)

    def load(self, name: str, model_class: type[Model]) -> Model | None:
        """Load the model saved as ``name``. Log a warning and return None if it doesn't exist."""
        document = self._journal(name).read()
        if document is None:
            log.warning("there is no model %r in %s", name, self._folder)
            return None
        if document["kind"] != model_class.__name__:
            raise TypeError(
                f"model {name!r} is a {document['kind']}, not a {model_class.__name__}"
            )
        return self._rebuilt(model_class, document["fields"])

    def _stored(self, name: str, value: object) -> object:
        """Serialize a value for JSON. DataFrames and PipelineModels are saved to a new subfolder and referenced by path."""
        if dataclasses.is_dataclass(value):
            return {
                field.name: self._stored(name, getattr(value, field.name))
                for field in dataclasses.fields(value)
            }
        if not isinstance(value, DataFrame | PipelineModel):
            return value
        path = f"{name}/part-{uuid.uuid4().hex}"
        (value.write.parquet if isinstance(value, DataFrame) else value.save)(
            f"{self._folder}/{path}"
        )
        return path

    def _rebuilt(self, target_type: type[Model], value: object) -> Model:
        if dataclasses.is_dataclass(target_type):
            return target_type(
                *(
                    self._rebuilt(field.type, value[field.name])
                    for field in dataclasses.fields(target_type)
                )
            )
        if target_type is DataFrame:
            return with_join_hint(self._spark.read.parquet(f"{self._folder}/{value}"))
        return (
            PipelineModel.load(f"{self._folder}/{value}")
            if target_type is PipelineModel
            else value
        )

    def _journal(self, name: str) -> Journal:
        return Journal(self._spark, f"{self._folder}/{name}")
