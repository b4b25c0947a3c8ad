"""Stored tables: external Parquet tables in Spark's catalog, read as ``<layer>.<name>``.

Every write goes to a fresh folder. Only then does a catalog statement point
the table, or one of its partitions, to that folder, so a failed write leaves
the table as it was and files outside the changed partitions are never
touched. With a persistent catalog (a Hive metastore) the tables outlive the
session.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from shelfwise import fs

# Partition column of tables that grow by appending: one partition per load.
LOAD = "load_id"
# Table properties: the store that made a table, and the places of its columns in the order in which they are
# read. Both are numbers, since Spark hides property values with words such as "url" or "token" in them.
_STORE, _ORDER = "shelfwise.store", "shelfwise.order"
# Property of a table kept in buckets: how many there are.
_BUCKETS = "shelfwise.buckets"
# Ids make up most of a large table; this codec halves them, which Parquet's default one cannot.
_CODEC = {"compression": "zstd"}


class TableStore:
    """The tables below one folder. Another store that writes a table of the same name takes the name over."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._id = hashlib.sha256(self.root.encode()).hexdigest()

    def _catalog(self, statement: str) -> None:
        self.spark.sql(statement)

    def _folder(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}/{uuid.uuid4().hex}"

    def properties(self, layer: str, name: str) -> dict[str, str]:
        """The table's properties; empty when there is no such table."""
        if not self.spark.catalog.tableExists(f"{layer}.{name}"):
            return {}
        return {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {layer}.{name}").collect()}

    def set_property(self, layer: str, name: str, key: str, value: str) -> None:
        self._catalog(f"ALTER TABLE {layer}.{name} SET TBLPROPERTIES ('{key}' = '{value}')")

    def exists(self, layer: str, name: str) -> bool:
        return self.properties(layer, name).get(_STORE) == self._id

    def read(self, layer: str, name: str) -> DataFrame:
        properties = self.properties(layer, name)
        if properties.get(_STORE) != self._id:
            raise FileNotFoundError(f"no table {layer}.{name} in {self.root}")
        table = self.spark.table(f"{layer}.{name}")
        return table.select(*(table.columns[int(i)] for i in properties[_ORDER].split(",")))

    def _create(self, schema: T.StructType, layer: str, name: str, folder: str, partition_by: Sequence[str],
                bucket_key: Sequence[str] = (), buckets: int = 0) -> None:
        """Make the table anew over ``folder``. A table that no store has made is not replaced."""
        self._catalog(f"CREATE DATABASE IF NOT EXISTS {layer}")
        if self.spark.catalog.tableExists(f"{layer}.{name}"):
            if _STORE not in self.properties(layer, name):
                raise FileExistsError(f"{layer}.{name} is a table of another owner")
            self._catalog(f"DROP TABLE {layer}.{name}")
        # The catalog puts partition columns last.
        places = [*(c for c in schema.names if c not in partition_by), *partition_by]
        order = ",".join(str(places.index(c)) for c in schema.names if c != LOAD)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        partitions = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        clusters = f"CLUSTERED BY ({', '.join(bucket_key)}) INTO {buckets} BUCKETS" if buckets else ""
        self._catalog(f"CREATE TABLE {layer}.{name} ({columns}) USING parquet {partitions} {clusters} LOCATION '{folder}' "
                      f"TBLPROPERTIES ('{_STORE}' = '{self._id}', '{_ORDER}' = '{order}', '{_BUCKETS}' = '{buckets}')")
        if partition_by:
            self._catalog(f"ALTER TABLE {layer}.{name} RECOVER PARTITIONS")

    def write(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = ()) -> None:
        """Replace the whole table with ``df``."""
        folder = self._folder(layer, name)
        df.write.partitionBy(*partition_by).parquet(folder, **_CODEC)
        self._publish(df, layer, name, folder, partition_by)

    def write_buckets(self, df: DataFrame, layer: str, name: str, key: Sequence[str], buckets: int,
                      add: bool = False) -> None:
        """Replace the whole table with ``df``, kept in buckets of ``key``, so that work per key needs no shuffle.

        ``df`` should already be partitioned on ``key`` into as many partitions; then each task writes one file.
        With ``add``, the rows join those in the table, which must have the same buckets. A write that stops while
        its files are put in place may leave some of them, so only add rows that may be added again.
        """
        if add:
            df.write.mode("append").bucketBy(buckets, *key).format("parquet").saveAsTable(f"{layer}.{name}")
            # The batches of a stream have a session of their own.
            self._catalog(f"REFRESH TABLE {layer}.{name}")
            return
        folder = self._folder(layer, name)
        self._catalog(f"CREATE DATABASE IF NOT EXISTS {layer}")
        # Spark writes bucket files only through a table; dropping it leaves the files of a given path.
        passing = f"{layer}.written_{uuid.uuid4().hex}"
        df.write.bucketBy(buckets, *key).option("path", folder).format("parquet").saveAsTable(passing)
        self._catalog(f"DROP TABLE {passing}")
        self._publish(df, layer, name, folder, (), key, buckets)

    def buckets(self, layer: str, name: str) -> int:
        """Number of buckets that the table is kept in; 0 for none or no such table."""
        return int(self.properties(layer, name).get(_BUCKETS, 0)) if self.exists(layer, name) else 0

    def _publish(self, df: DataFrame, layer: str, name: str, folder: str, partition_by: Sequence[str],
                 bucket_key: Sequence[str] = (), buckets: int = 0) -> None:
        """Let the table hold the files in ``folder``."""
        same = (not partition_by and self.exists(layer, name) and self.buckets(layer, name) == buckets
                and [(f.name, f.dataType) for f in self.spark.table(f"{layer}.{name}").schema]
                == [(f.name, f.dataType) for f in df.schema])
        if same:
            self._catalog(f"ALTER TABLE {layer}.{name} SET LOCATION '{folder}'")
        else:
            self._create(df.schema, layer, name, folder, partition_by, bucket_key, buckets)

    def _partitions(self, layer: str, name: str, column: str) -> set[str]:
        """Values of the only partition column, as they stand in folder names."""
        shown = self.spark.sql(f"SHOW PARTITIONS {layer}.{name}").collect()
        return {r.partition.removeprefix(f"{column}=") for r in shown}

    def replace_partitions(self, df: DataFrame, layer: str, name: str, column: str, values: Iterable[object]) -> None:
        """Let the partitions with the given ``values`` hold exactly ``df``; others keep their files.

        Each partition changes at once, but one after the other. If a run
        stops in between, the caller repeats the call with the same rows.
        """
        folder = self._folder(layer, name)
        df.write.partitionBy(column).parquet(folder, **_CODEC)
        written, known = set(fs.list_names(self.spark, folder)), self._partitions(layer, name, column)
        for value in values:
            text = "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
            partition = f"PARTITION ({column} = {'null' if value is None else repr(text)})"
            place = f"{column}={text}"
            if place in written and text in known:
                self._catalog(f"ALTER TABLE {layer}.{name} {partition} SET LOCATION '{folder}/{place}'")
            elif place in written:
                self._catalog(f"ALTER TABLE {layer}.{name} ADD {partition} LOCATION '{folder}/{place}'")
            elif text in known:
                self._catalog(f"ALTER TABLE {layer}.{name} DROP {partition}")

    def create_empty(self, schema: T.StructType, layer: str, name: str) -> None:
        """Create a table without rows, to be filled by ``append``, unless it exists."""
        if not self.exists(layer, name):
            folder = self._folder(layer, name)
            fs.mkdirs(self.spark, folder)
            self._create(T.StructType([*schema.fields, T.StructField(LOAD, T.StringType())]), layer, name, folder, [LOAD])

    def append(self, df: DataFrame, layer: str, name: str, token: str | None = None) -> None:
        """Add ``df`` as a partition of its own; the table must come from ``create_empty``.

        What was appended under a ``token`` before is not added again, so a
        repeated batch counts once.
        """
        load = hashlib.sha256(token.encode()).hexdigest() if token else uuid.uuid4().hex
        if token and load in self._partitions(layer, name, LOAD):
            return
        folder = self._folder(layer, name)
        df.select(*self.read(layer, name).columns).write.parquet(folder, **_CODEC)
        self._catalog(f"ALTER TABLE {layer}.{name} ADD IF NOT EXISTS PARTITION ({LOAD} = '{load}') LOCATION '{folder}'")

    def replace_rows(self, replaced: Column, rows: DataFrame, layer: str, name: str) -> None:
        """In a table of appended loads, put ``rows`` in place of the rows for which ``replaced`` holds.

        Only loads with such rows are written anew, and the new rows join the
        first of them. ``replaced`` must not be NULL for any row.
        """
        table = self.spark.table(f"{layer}.{name}")
        # As many values as there are loads with replaced rows.
        loads = sorted(r[0] for r in table.where(replaced).select(LOAD).distinct().collect()) or [uuid.uuid4().hex]
        kept = table.where(F.col(LOAD).isin(loads) & ~replaced)
        self.replace_partitions(kept.unionByName(rows.select(*self.read(layer, name).columns, F.lit(loads[0]).alias(LOAD))),
                                layer, name, LOAD, loads)

    def high_water_mark(self, layer: str, name: str, column: str):
        """Largest value of ``column``; None for an empty or missing table."""
        return self.read(layer, name).agg(F.max(column)).first()[0] if self.exists(layer, name) else None
