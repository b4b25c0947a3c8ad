"""Stored tables: readable by name after every write, failed writes, repeated loads, tables of other owners."""

import pytest

from shelfwise.session import new_workspace
from shelfwise.storage import TableStore


@pytest.fixture
def store(spark):
    # Spark hides table properties that look like an address or a secret.
    return TableStore(spark, new_workspace(spark, "storage-url-token"))


def stop_at(monkeypatch, word):
    """Let the next catalog statement with ``word`` in it fail."""
    run = TableStore._catalog

    def maybe_stop(self, statement):
        if word in statement:
            raise RuntimeError("stopped")
        run(self, statement)
    monkeypatch.setattr(TableStore, "_catalog", maybe_stop)


def ids(spark, name):
    return sorted(r.id for r in spark.table(f"retries.{name}").collect())


@pytest.mark.parametrize("partition_by", [(), ("day",)])
def test_failed_write_keeps_the_table_and_can_be_repeated(spark, store, monkeypatch, partition_by):
    store.write(spark.range(3).selectExpr("id", "0 AS day"), "retries", "whole", partition_by)
    rows = spark.range(10).selectExpr("id", "CAST(id % 2 AS INT) AS day")
    broken = rows.selectExpr("IF(id = 7, raise_error('bad row'), id) AS id", "day")
    with pytest.raises(Exception, match="bad row"):
        store.write(broken, "retries", "whole", partition_by)
    assert ids(spark, "whole") == [0, 1, 2]
    store.write(rows, "retries", "whole", partition_by)
    assert ids(spark, "whole") == list(range(10)) and store.read("retries", "whole").columns == ["id", "day"]


def test_an_append_counts_once_and_leaves_earlier_loads_alone(spark, store, monkeypatch):
    store.create_empty(spark.range(0).schema, "retries", "grown")
    store.append(spark.range(3), "retries", "grown")
    first = store.read("retries", "grown").inputFiles()
    with monkeypatch.context() as m:
        stop_at(m, "ADD IF NOT EXISTS")
        with pytest.raises(RuntimeError, match="stopped"):
            store.append(spark.range(3, 5), "retries", "grown", token="batch")
    assert ids(spark, "grown") == [0, 1, 2]
    for _ in range(2):
        store.append(spark.range(3, 5), "retries", "grown", token="batch")
    assert ids(spark, "grown") == [0, 1, 2, 3, 4]
    assert set(first) < set(store.read("retries", "grown").inputFiles())


def test_replaced_partitions_come_go_and_stay(spark, store):
    def rows(*pairs):
        return spark.createDataFrame(pairs, "id long, day date").selectExpr("id", "day")

    import datetime as dt
    a, b, c = (dt.date(2026, 3, d) for d in (1, 2, 3))
    store.write(rows((1, a), (2, b), (3, None), (4, c)), "retries", "days", ["day"])
    untouched = store.read("retries", "days").where("day = '2026-03-03'").inputFiles()
    store.replace_partitions(rows((5, a), (6, None), (7, dt.date(2026, 4, 1))), "retries", "days", "day",
                             [a, b, None, dt.date(2026, 4, 1)])
    assert sorted(map(tuple, spark.table("retries.days").collect())) == [
        (4, c), (5, a), (6, None), (7, dt.date(2026, 4, 1))]
    assert store.read("retries", "days").where("day = '2026-03-03'").inputFiles() == untouched


def test_columns_keep_their_order(spark, store):
    rows = spark.range(2).selectExpr("'x' AS url", "1 AS day", "id", "2 AS hour")
    store.write(rows, "retries", "ordered", ["day", "hour"])
    assert store.read("retries", "ordered").columns == rows.columns


def test_replaced_rows_rewrite_only_their_loads(spark, store):
    store.create_empty(spark.range(0).schema, "retries", "inputs")
    store.append(spark.range(0, 3), "retries", "inputs")
    files = store.read("retries", "inputs").inputFiles()
    store.append(spark.range(3, 6), "retries", "inputs")
    from pyspark.sql import functions as F
    store.replace_rows(F.col("id") > 4, spark.range(50, 52), "retries", "inputs")
    assert ids(spark, "inputs") == [0, 1, 2, 3, 4, 50, 51]
    assert set(files) < set(store.read("retries", "inputs").inputFiles())


def test_a_table_of_another_owner_stays(spark, store, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS retries")
    spark.range(7).write.option("path", f"{tmp_path}/foreign").saveAsTable("retries.foreign")
    with pytest.raises(FileExistsError):
        store.write(spark.range(2), "retries", "foreign")
    assert spark.table("retries.foreign").count() == 7
    spark.sql("DROP TABLE retries.foreign")
