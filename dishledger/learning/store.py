"""Model persistence: each model's folder holds its parameters as JSON and any tables as Parquet."""

import json
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from dishledger.storage.files import Folder
from dishledger.storage.scratch import scratch_folder


@dataclass(frozen=True)
class ModelFolder:
    """Storage location for a fitted model. Each fit needs a new folder; saved models are never overwritten."""

    spark: SparkSession
    path: str

    @classmethod
    def at(cls, spark: SparkSession, path: str | None = None) -> Self:
        """Return the model folder at `path`, defaulting to a new folder in the shared scratch space."""
        return cls(spark, path or scratch_folder(spark, "model"))

    def save_parameters(self, parameters: dict[str, Any]) -> None:
        """Save the model's fixed-size parameters as JSON."""
        Folder(self.spark, self.path).write_new_text(
            "parameters.json", json.dumps(parameters, indent=2)
        )

    def parameters(self) -> dict[str, Any]:
        """Load the model's fixed-size parameters."""
        return json.loads(Folder(self.spark, self.path).read_text("parameters.json"))

    def save_table(self, name: str, df: DataFrame) -> DataFrame:
        """Save a model table as Parquet and return a DataFrame that reads it back."""
        df.write.parquet(f"{self.path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def table(self, name: str) -> DataFrame:
        """Load a model table by name."""
        return self.spark.read.parquet(f"{self.path}/{name}")
