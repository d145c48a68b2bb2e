"""Base classes for dataclass-based Spark ML stages, and persistence for fitted models."""

from __future__ import annotations

import base64
import dataclasses
import importlib
import uuid
from datetime import datetime, timedelta
from typing import Any

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession

from loadloom.functions.time import to_micros
from loadloom.storage import read_latest_json, publish_json, write_json

_LOADABLE_PACKAGES = ("loadloom.", "pyspark.ml.")


class InsufficientTrainingDataError(ValueError):
    """Raised when there are too few training rows to fit a model."""


class Stage(Estimator):
    """An estimator whose parameters are dataclass fields. It can be used in any ``Pipeline``."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


class FittedStage(Model, MLWritable, MLReadable):
    """A transformer whose state is dataclass fields. It is saved with its ``PipelineModel``."""

    def __post_init__(self) -> None:
        Model.__init__(self)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader()


class _StageWriter(MLWriter):
    def __init__(self, stage: FittedStage) -> None:
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        metadata = {"class": _class_name(self.stage), "uid": self.stage.uid}
        write_json(self.sparkSession, f"{path}/metadata/part-00000", metadata)
        save_fitted(self.sparkSession, path, self.stage)


class _StageReader(MLReader):
    def load(self, path: str) -> FittedStage:
        return load_fitted(self.sparkSession, path)


def save_fitted(spark: SparkSession, folder: str, model: Any) -> None:
    """Save a fitted dataclass as JSON, with its DataFrames and Spark ML models in subfolders.

    The save is atomic and supersedes earlier versions without modifying them.
    """
    publish_json(spark, folder, _encode(model, folder))


def load_fitted(spark: SparkSession, folder: str) -> Any:
    """Load the latest model in ``folder``. Unlike unpickling, this runs no code from the files."""
    payload = read_latest_json(spark, folder)
    if payload is None:
        raise FileNotFoundError(f"Nothing has been saved in {folder}")
    return _decode(payload, spark, folder)


def _encode(value: Any, folder: str) -> Any:
    match value:
        case _ if dataclasses.is_dataclass(value):
            fields = {
                field.name: getattr(value, field.name)
                for field in dataclasses.fields(value)
            }
            return {"dataclass": _class_name(value), "fields": _encode(fields, folder)}
        case DataFrame():
            subfolder = f"table-{uuid.uuid4().hex}"
            value.write.parquet(f"{folder}/{subfolder}")
            return {"table": subfolder}
        case MLWritable():
            subfolder = f"model-{uuid.uuid4().hex}"
            value.save(f"{folder}/{subfolder}")
            return {"model": _class_name(value), "subfolder": subfolder}
        case np.ndarray():
            base64_data = base64.b64encode(value.tobytes()).decode()
            return {
                "array": base64_data,
                "dtype": value.dtype.str,
                "shape": value.shape,
            }
        case np.generic():
            return value.item()
        case datetime():
            return {"instant": value.isoformat()}
        case timedelta():
            return {"microseconds": to_micros(value)}
        case dict():
            return {
                "items": {key: _encode(item, folder) for key, item in value.items()}
            }
        case list() | tuple():
            return [_encode(item, folder) for item in value]
    return value


def _decode(payload: Any, spark: SparkSession, folder: str) -> Any:
    match payload:
        case {"dataclass": name, "fields": fields}:
            return _find_class(name)(**_decode(fields, spark, folder))
        case {"table": subfolder}:
            return spark.read.parquet(f"{folder}/{subfolder}")
        case {"model": name, "subfolder": subfolder}:
            return _find_class(name).load(f"{folder}/{subfolder}")
        case {"array": base64_data, "dtype": dtype, "shape": shape}:
            return np.frombuffer(base64.b64decode(base64_data), dtype).reshape(shape)
        case {"instant": iso_timestamp}:
            return datetime.fromisoformat(iso_timestamp)
        case {"microseconds": micros}:
            return timedelta(microseconds=micros)
        case {"items": items}:
            return {key: _decode(item, spark, folder) for key, item in items.items()}
        case list():
            return tuple(_decode(item, spark, folder) for item in payload)
    return payload


def _class_name(value: Any) -> str:
    return f"{type(value).__module__}.{type(value).__name__}"


def _find_class(name: str) -> type:
    module_name, _, class_name = name.rpartition(".")
    if module_name.startswith(_LOADABLE_PACKAGES):
        cls = getattr(importlib.import_module(module_name), class_name)
        if isinstance(cls, type) and cls.__module__ == module_name:
            return cls
    raise ValueError(f"{name} is not a class that saved models may name")
