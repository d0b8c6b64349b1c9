"""Storage for the model artifacts and metrics of a training run."""

import logging
from typing import TypeVar

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from tickerpulse.sources.files import Location

logger = logging.getLogger(__name__)

Model = TypeVar("Model", bound=MLWritable)


class ModelFolder:
    """The output directory of one training run. Artifacts are never overwritten, so each run needs its own."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def keep_model(self, model: Model, name: str = "model") -> Model:
        """Save a model and return the reloaded copy, so that results come from the persisted artifact."""
        model.write().save(f"{self.path}/{name}")
        return type(model).load(f"{self.path}/{name}")

    def keep_table(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def report(self, **metrics: float | None) -> None:
        """Log evaluation metrics and write them to `report.json`."""
        logger.info("%s: %s", self.path, metrics)
        Location(self.spark, f"{self.path}/report.json").write_json(metrics)
