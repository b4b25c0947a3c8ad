"""Stored full builds, incremental refreshes, replays and fact layout jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shelfwise.functions.typing import utc_instant
from shelfwise.jobs.common import build_stored, new_store
from shelfwise.operators.layout import cluster_by
from shelfwise.plans import builds
from shelfwise.plans.audits import count_both
from shelfwise.plans.checks import validate_raw_records
from shelfwise.plans.marts import FACT_CLUSTER_KEYS
from shelfwise.plans.models import LAYER, MODEL_KEYS, MODEL_ORDER, STAGING_ORDER, model_frames
from shelfwise.plans.reports import daily_kpis
from shelfwise.schemas import ENTITIES
from shelfwise.sources.raw import read_all_raw
from shelfwise.storage import TableStore

# The load-time cut between the first and second run of the two-run jobs.
DEFAULT_CUT = dt.datetime(2026, 3, 14)
# Cells of keys in which stored and rebuilt tables are summed up before rows are compared.
DRIFT_CELLS = 4096


def staging_full_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = build_stored(spark, tables_dir, STAGING_ORDER, label="staging")
    return builds.row_counts(store, STAGING_ORDER)


def marts_full_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = build_stored(spark, tables_dir, MODEL_ORDER, label="marts")
    return builds.row_counts(store)


def build_valid(store: TableStore, raw: Mapping[str, DataFrame], incremental: bool = True) -> None:
    """Build all models from the raw rows that can be staged; malformed rows go to ``raw.quarantine``.

    The good rows are stored unchanged as ``valid.<raw table>``. When the newest
    version of a key is malformed, its latest good version stands.
    """
    quarantined, good = validate_raw_records(raw, numbers=True)
    store.write(quarantined, "raw", "quarantine")
    for entity, rows in good.items():
        store.write(rows, "valid", ENTITIES[entity].raw_table)
    builds.build_all(store, {e: store.read("valid", ENTITIES[e].raw_table) for e in good}, incremental=incremental)


def build_from_valid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good, malformed and staged rows of every raw table after a build from the good rows alone."""
    store = new_store(spark, "valid-rows")
    build_valid(store, read_all_raw(spark, tables_dir), incremental=False)
    # Each malformed row has exactly one first fault.
    bad = (store.read("raw", "quarantine").where("fault = 0").groupBy("table_name")
           .agg(F.count(F.lit(1)).alias("bad_rows")))

    sizes = reduce(DataFrame.unionByName, (
        store.read(layer, table).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(entity.raw_table).alias("table_name"), F.lit(column).alias("kind"), "rows")
        for name, entity in ENTITIES.items()
        for layer, table, column in (("valid", entity.raw_table, "good_rows"), ("staging", f"stg_{name}", "staged_rows"))))
    sizes = sizes.groupBy("table_name").pivot("kind", ["good_rows", "staged_rows"]).sum("rows")
    return sizes.join(bad, "table_name", "left").select(
        "table_name", "good_rows", F.coalesce("bad_rows", F.lit(0)).cast("long").alias("bad_rows"), "staged_rows")


def raw_high_water_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = build_stored(spark, tables_dir, MODEL_ORDER, label="marks")
    return builds.high_water_marks(store)


def _before(raw: dict[str, DataFrame], cut: dt.datetime) -> dict[str, DataFrame]:
    return {k: v.where(F.col("ingested_at") < utc_instant(cut)) for k, v in raw.items()}


def _two_runs(spark: SparkSession, tables_dir: str, models: Sequence[str], cut: dt.datetime) -> TableStore:
    """``models`` built from the loads before ``cut``, then brought up to date with all loads."""
    raw = read_all_raw(spark, tables_dir)
    store = new_store(spark, "two-runs")
    builds.build_all(store, _before(raw, cut), models)
    builds.build_all(store, raw, models)
    return store


def incremental_refresh(spark: SparkSession, tables_dir: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Run 1 on the loads before ``cut``, run 2 on all loads; sizes after run 2."""
    return builds.row_counts(_two_runs(spark, tables_dir, MODEL_ORDER, cut))


def upsert_sales_corrections(spark: SparkSession, tables_dir: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """The sales fact after corrected and new sales were applied to it."""
    return _two_runs(spark, tables_dir, ["stg_sales", "fact_sales"], cut).read("marts", "fact_sales")


def upsert_inventory_snapshots(spark: SparkSession, tables_dir: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """The inventory fact after late and corrected snapshots were applied to it."""
    return _two_runs(spark, tables_dir, ["stg_inventory", "fact_inventory"], cut).read("marts", "fact_inventory")


def refresh_fact_partitions(spark: SparkSession, tables_dir: str, cut: dt.datetime = dt.datetime(2026, 3, 17)
                            ) -> DataFrame:
    """Rows per business date of every fact after its second run, and whether that run touched the date."""
    raw = read_all_raw(spark, tables_dir)
    store = new_store(spark, "fact-dates")
    builds.build_all(store, _before(raw, cut))
    builds.build_all(store, raw, [m for m in MODEL_ORDER if m not in FACT_CLUSTER_KEYS])
    reports = []
    for fact, (day, *_) in FACT_CLUSTER_KEYS.items():
        dates = [(d,) for d in builds.refresh_fact(store, fact)]
        touched = spark.createDataFrame(dates, "business_date date").withColumn("touched", F.lit(True))
        rows = store.read("marts", fact).groupBy(F.col(day).alias("day")).agg(F.count(F.lit(1)).alias("rows"))
        reports.append(
            rows.join(touched, F.col("day").eqNullSafe(F.col("business_date")), "full")
            .select(F.lit(fact).alias("fact"), F.coalesce("day", "business_date").alias("business_date"),
                    F.coalesce("rows", F.lit(0)).cast("long").alias("row_count"),
                    F.coalesce("touched", F.lit(False)).alias("touched")))
    return reduce(DataFrame.unionByName, reports)


def dashboard_daily_kpis(spark: SparkSession, tables_dir: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Daily key figures from the stored facts, themselves stored as ``marts.daily_kpis``."""
    store = _two_runs(spark, tables_dir, MODEL_ORDER, cut)
    store.write(daily_kpis(*(spark.table(f"marts.{fact}") for fact in FACT_CLUSTER_KEYS)), "marts", "daily_kpis")
    return store.read("marts", "daily_kpis")


def _cell(model: str) -> Column:
    """One of ``DRIFT_CELLS`` numbers for each key of the model."""
    return F.pmod(F.xxhash64(*MODEL_KEYS[model]), F.lit(DRIFT_CELLS))


def _cell_sums(model: str, rows: DataFrame, sign: int) -> DataFrame:
    """Number of rows in each cell and sums of their 128-bit fingerprints, times ``sign``."""
    # A hash skips NULLs, so it also covers where they are.
    values = [*map(F.col, rows.columns), *(F.col(c).isNull() for c in rows.columns)]
    hashes = F.xxhash64(*values), F.xxhash64(F.lit(1), *values)
    halves = [half for h in hashes for half in (F.shiftrightunsigned(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]
    return rows.groupBy(F.lit(model).alias("model"), _cell(model).alias("cell")).agg(
        F.count_if(F.lit(sign > 0)).alias("stored"), (sign * F.count(F.lit(1))).alias("rows"),
        *((sign * F.sum(half)).alias(f"sum_{i}") for i, half in enumerate(halves)))


def compare_with_rebuild(store: TableStore, rebuilt: Mapping[str, DataFrame]) -> DataFrame:
    """For each model, how far its stored table has drifted from the rebuilt one.

    Every row needs an equal partner of its own. Those without one are stored as
    ``drift.<model>``, with their side and how many there are. Both tables are
    first summed up in cells of their keys; only rows of cells whose sums differ are
    exchanged and compared.
    """
    sums = reduce(DataFrame.unionByName, (
        _cell_sums(model, rows, sign) for model, full in rebuilt.items()
        for rows, sign in ((store.read(LAYER[model], model), 1), (full, -1))))
    measures = [c for c in sums.columns if c not in ("model", "cell")]
    differs = reduce(Column.__or__, (F.col(c) != 0 for c in measures if c != "stored"))
    # One row per model, with at most as many cells as there are.
    found = {r.model: r for r in sums.groupBy("model", "cell").agg(*(F.sum(c).alias(c) for c in measures))
             .groupBy("model").agg(F.sum("stored").alias("size"), F.collect_list(F.when(differs, F.col("cell"))).alias("cells"))
             .collect()}
    reports = []
    for model, full in rebuilt.items():
        size, cells = (found[model]["size"], found[model].cells) if model in found else (0, [])
        drifted = _cell(model).isin(cells) if cells else F.lit(False)
        extra = F.col("_left") - F.col("_right")
        store.write(count_both(store.read(LAYER[model], model).where(drifted), full.where(drifted)).where(extra != 0)
                    .withColumns({"_model": F.lit(model), "_side": F.when(extra > 0, "incremental").otherwise("full"),
                                  "_rows": F.abs(extra)}).drop("_left", "_right"), "drift", model)
        only = [F.coalesce(F.sum(F.when(F.col("_side") == side, F.col("_rows"))), F.lit(0))
                for side in ("incremental", "full")]
        # Keys with a NULL in them are not counted.
        *unmatched, keys = store.read("drift", model).agg(*only, F.countDistinct(*MODEL_KEYS[model])).first()
        reports.append((model, size, size - unmatched[0] + unmatched[1], *unmatched, keys))
    return store.spark.createDataFrame(
        reports, "model string, incremental_rows long, full_rows long, only_incremental long, only_full long, "
                 "drifted_keys long")


def incremental_drift_audit(spark: SparkSession, tables_dir: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Rows in which the tables after two incremental runs differ from a full rebuild."""
    store = _two_runs(spark, tables_dir, MODEL_ORDER, cut)
    return compare_with_rebuild(store, model_frames(read_all_raw(spark, tables_dir)))


def replay_incremental_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every load in stamp order through the incremental models.

    Run i sees all raw rows stamped up to the i-th distinct stamp and applies
    every model's cursor; a model whose delta is empty keeps its table.
    """
    raw = read_all_raw(spark, tables_dir)
    # One value per load: bounded by the number of loads, not by data.
    stamps = sorted({r.ingested_at for df in raw.values() for r in df.select("ingested_at").distinct().collect()
                     if r.ingested_at is not None})
    store = new_store(spark, "replay")
    changed = {m: 0 for m in MODEL_ORDER}
    for i, stamp in enumerate(stamps):
        upto = {k: v.where(F.col("ingested_at") <= F.lit(stamp)) for k, v in raw.items()}
        if i == 0:
            builds.build_all(store, upto)
            continue
        for m, did in builds.build_all(store, upto).items():
            changed[m] += int(did)
    runs = spark.createDataFrame([(m, c) for m, c in changed.items()], "model string, changed_runs int")
    return builds.row_counts(store).join(runs, "model").select("model", "row_count", "changed_runs")


def cluster_fact_layout(spark: SparkSession, tables_dir: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite the three facts clustered on their three keys; report rows and files."""
    facts = model_frames(read_all_raw(spark, tables_dir))
    store = new_store(spark, "layout")
    rows = []
    for fact, keys in FACT_CLUSTER_KEYS.items():
        store.write(cluster_by(facts[fact], keys, rows_per_file=rows_per_file), "marts", fact)
        rows.append((fact, len(store.read("marts", fact).inputFiles())))
    files = spark.createDataFrame(rows, "fact string, files long")
    counts = None
    for fact in FACT_CLUSTER_KEYS:
        c = store.read("marts", fact).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(fact).alias("fact"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts.join(files, "fact").select("fact", "row_count", "files")
