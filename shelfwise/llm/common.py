"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import shelfwise
from shelfwise.session import new_workspace


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    Cuts the lineage, so that later steps neither repeat the work nor depend
    on executors that may be lost.
    """
    path = new_workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@lru_cache(maxsize=None)
def _ship(application: str) -> None:
    # Sources, not compiled files: the package's own folder may be read-only.
    path = os.path.join(tempfile.mkdtemp(prefix="shelfwise-"), "shelfwise.zip")
    package = Path(shelfwise.__file__).parent
    with zipfile.ZipFile(path, "w", strict_timestamps=False) as archive:
        for source in sorted(package.rglob("*.py")):
            archive.write(source, source.relative_to(package.parent))
    SparkSession.active().sparkContext.addPyFile(path)


def ship_package(spark: SparkSession) -> None:
    """Let the Python workers of all executors import this package; done once per application."""
    _ship(spark.sparkContext.applicationId)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema) -> DataFrame:
    """``df.mapInArrow`` with this package at hand in the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def values(column: pa.Array) -> Iterator:
    """The column's values one at a time, so that long texts are not all copied at once."""
    return (x.as_py() for x in column)
