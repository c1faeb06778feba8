"""Reading the raw exports with their declared schemas."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from splitledger.sources.schemas import RAW_SCHEMAS


def source_path(location: str, name: str, fmt: str = "parquet") -> str:
    """``location/name.fmt``: where one export of the folder lives."""
    return os.path.join(location, f"{name}.{fmt}")


def read_source(spark: SparkSession, name: str, location: str, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> DataFrame:
    """Full scan of one of the seven named exports, never schema-inferred.

    Selecting columns or filtering the result prunes and pushes down into the
    scan, so only what a pipeline uses is read.
    """
    schema = RAW_SCHEMAS[name]
    reader = spark.read.schema(schema).format(fmt)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(source_path(location, name, fmt))


class SourceTables:
    """The seven raw exports of one folder, each read lazily with its schema."""

    def __init__(self, spark: SparkSession, location: str, fmt: str = "parquet"):
        self.spark, self.location, self.fmt = spark, location, fmt

    def read(self, name: str) -> DataFrame:
        return read_source(self.spark, name, self.location, self.fmt)

    @cached_property
    def form_response(self) -> DataFrame:
        return self.read("form_response")

    @cached_property
    def form_activity(self) -> DataFrame:
        return self.read("form_activity")

    @cached_property
    def form_payment(self) -> DataFrame:
        return self.read("form_payment")

    @cached_property
    def config_commission_relationship(self) -> DataFrame:
        return self.read("config_commission_relationship")

    @cached_property
    def config_commission(self) -> DataFrame:
        return self.read("config_commission")

    @cached_property
    def config_bonus(self) -> DataFrame:
        return self.read("config_bonus")

    @cached_property
    def config_draw(self) -> DataFrame:
        return self.read("config_draw")
