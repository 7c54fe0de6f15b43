"""Spark ML persistence for fitted stages: params are saved as metadata alongside the model data."""

from abc import abstractmethod

from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import SparkSession


class FittedDataMixin(MLReadable, MLWritable):
    """Persists a stage's fitted data along with its params. Requires a no-argument constructor."""

    @abstractmethod
    def save_data(self, spark: SparkSession, folder: str) -> None:
        """Write the fitted data to ``folder``."""

    @abstractmethod
    def load_data(self, spark: SparkSession, folder: str) -> None:
        """Restore the fitted data written by ``save_data``."""

    def write(self) -> DefaultParamsWriter:
        """Return the writer used to save this stage, alone or in a pipeline."""
        return _Writer(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return the reader used to load this stage, alone or in a pipeline."""
        return _Reader(cls)


class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        """Write the data, then the metadata, so that a partially written stage cannot be loaded."""
        self.instance.save_data(self.sparkSession, f"{path}/data")
        super().saveImpl(path)


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> FittedDataMixin:
        stage = super().load(path)
        stage.load_data(self.sparkSession, f"{path}/data")
        return stage
