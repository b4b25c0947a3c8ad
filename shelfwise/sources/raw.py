"""Read the seven raw tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfwise.schemas import ENTITIES


def conform(df: DataFrame, entity: str) -> DataFrame:
    """Select the declared raw columns in order, cast to their declared types."""
    schema = ENTITIES[entity].raw_schema
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    """The raw table ``raw_<entity>`` stored as Parquet below ``tables_dir``."""
    return conform(spark.read.parquet(f"{tables_dir.rstrip('/')}/raw_{entity}.parquet"), entity)


def read_all_raw(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, tables_dir, name) for name in ENTITIES}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
