"""Continuous auto-load of landed outputs into the raw tables.

Each entity's landing folder is read as a file stream; every new output is
appended to its raw table once. The stream's checkpoint records which files
were taken, and each micro-batch is appended under a token naming the
checkpoint and batch, so a batch retried after a crash is not added twice.
Run with ``available_now`` to process what has arrived and stop.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwise.schemas import ENTITIES
from shelfwise.sources.bulk import create_namespaces, create_raw_tables
from shelfwise.storage import TableStore
from shelfwise.streaming.state import MAX_FILE_AGE


def start_auto_load(spark: SparkSession, landing_root: str, store: TableStore, entity: str,
                    checkpoint: str, available_now: bool = True,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    ent = ENTITIES[entity]
    create_namespaces(spark)
    create_raw_tables(store, [entity])
    reader = spark.readStream.schema(ent.raw_schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(f"{landing_root}/{entity}")

    def append_batch(batch, batch_id: int) -> None:
        store.append(batch, "raw", ent.raw_table, token=f"{checkpoint}#{batch_id}")

    writer = (stream.writeStream.foreachBatch(append_batch)
              .option("checkpointLocation", checkpoint)
              .queryName(f"auto_load_{entity}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def auto_load_all(spark: SparkSession, landing_root: str, store: TableStore, checkpoint_root: str,
                  entities=ENTITIES) -> None:
    """Process every output that has arrived, for each entity, then stop."""
    for e in entities:
        q = start_auto_load(spark, landing_root, store, e, f"{checkpoint_root}/{e}")
        q.awaitTermination()
