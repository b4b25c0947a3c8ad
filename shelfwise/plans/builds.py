"""Stored builds of the fourteen models: full refresh and incremental refresh.

Incremental rule, per model: keep the input rows whose load stamp is strictly
newer than the largest stamp already in the model's own table (everything
when the table is missing or empty), transform them, then replace the target
rows whose key occurs in that delta with the delta rows. NULL keys never
match, so NULL-key rows accumulate. A model whose delta is empty keeps its
table untouched.

Facts are stored by business date. A refresh writes only the dates that it
changes; the files of all other dates stay.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

from pyspark.sql import DataFrame, Window, functions as F

from shelfwise.functions.typing import ntz_literal, utc_instant
from shelfwise.plans import marts, staging
from shelfwise.plans.models import LAYER, MODEL_KEYS, MODEL_ORDER, STAMP_COLUMN
from shelfwise.storage import TableStore

# Table property of a fact: the newest load that it holds completely.
LOADED_UNTIL = "shelfwise.loaded_until"


def _transform(model: str, store: TableStore, inputs: Mapping[str, DataFrame]) -> DataFrame:
    """The model applied to ``inputs`` (raw rows for staging, stored tables for marts)."""
    if model.startswith("stg_"):
        entity, fn = staging.STAGING_MODELS[model]
        return fn(inputs[entity])
    if model == "dim_products":
        return marts.dim_products(inputs["stg_products"], store.read("staging", "stg_suppliers"))
    if model == "fact_shipments":
        return marts.fact_shipments(inputs["stg_shipments"], store.read("marts", "dim_products"))
    source = {"dim_suppliers": "stg_suppliers", "dim_warehouses": "stg_warehouses",
              "dim_stores": "stg_stores", "fact_sales": "stg_sales",
              "fact_inventory": "stg_inventory"}[model]
    fn = getattr(marts, model)
    return fn(inputs[source])


def _input_for(model: str, store: TableStore, raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    if model.startswith("stg_"):
        return {staging.STAGING_MODELS[model][0]: raw[staging.STAGING_MODELS[model][0]]}
    source = {"dim_products": "stg_products", "dim_suppliers": "stg_suppliers",
              "dim_warehouses": "stg_warehouses", "dim_stores": "stg_stores",
              "fact_sales": "stg_sales", "fact_inventory": "stg_inventory",
              "fact_shipments": "stg_shipments"}[model]
    return {source: store.read("staging", source)}


def _newer_than(inputs: dict[str, DataFrame], model: str, mark) -> dict[str, DataFrame]:
    if mark is None:
        return inputs
    if model.startswith("stg_"):
        # Raw stamps are stored instants: compare with an instant literal so the
        # filter reaches the Parquet scan.
        return {k: v.where(F.col("ingested_at") > utc_instant(mark)) for k, v in inputs.items()}
    return {k: v.where(F.col("ingested_at") > ntz_literal(mark)) for k, v in inputs.items()}


def _nothing_in(inputs: Mapping[str, DataFrame]) -> bool:
    """Whether there is nothing to do. Each model has a row for every key of its input, so only the stamps are read."""
    return all(df.isEmpty() for df in inputs.values())


def upsert(target: DataFrame, delta: DataFrame, key: Iterable[str]) -> DataFrame:
    """Target rows whose key is not in ``delta``, plus all ``delta`` rows."""
    key = list(key)
    return target.join(delta.select(*key).distinct(), key, "left_anti").unionByName(delta)


def _places(fact: str) -> list[str]:
    """The fact's sort keys and, behind them, the rest of its key."""
    return list(dict.fromkeys((*marts.FACT_CLUSTER_KEYS[fact], *MODEL_KEYS[fact])))


def _by_date(fact: str, df: DataFrame) -> DataFrame:
    """``df`` in order of the fact's sort keys, date first; a date with many rows is split over several tasks."""
    keys = marts.FACT_CLUSTER_KEYS[fact]
    return df.repartitionByRange(*_places(fact)).sortWithinPartitions(*keys)


def _merge_by_date(fact: str, stored: DataFrame, replaced: DataFrame, delta: DataFrame) -> DataFrame:
    """``stored`` without the rows that ``replaced`` names, plus all ``delta`` rows, in the order of ``_by_date``.

    ``replaced`` has the ``_places`` of stored rows. It is sorted in with
    them, so the stored rows are exchanged once, for their order, and not for a join as well.
    """
    places, gone = _places(fact), F.col("_side") < 0
    rows = (stored.withColumn("_side", F.lit(0)).unionByName(delta.withColumn("_side", F.lit(1)))
            .unionByName(replaced.withColumn("_side", F.lit(-1)), allowMissingColumns=True)
            .repartitionByRange(*places))
    return (rows.withColumn("_replaced", F.bool_or(gone).over(Window.partitionBy(*places)))
            .where((F.col("_side") > 0) | ~F.col("_replaced")).drop("_side", "_replaced")
            .sortWithinPartitions(*marts.FACT_CLUSTER_KEYS[fact]))


def _write_fact(store: TableStore, fact: str, rows: DataFrame) -> None:
    store.write(_by_date(fact, rows), "marts", fact, partition_by=[marts.FACT_CLUSTER_KEYS[fact][0]])
    _note_loaded(store, fact, store.high_water_mark("marts", fact, STAMP_COLUMN[fact]))


def _note_loaded(store: TableStore, fact: str, stamp: datetime | None) -> None:
    if stamp is not None:
        store.set_property("marts", fact, LOADED_UNTIL, stamp.isoformat())


def refresh_fact(store: TableStore, fact: str) -> list[date | None]:
    """Apply newly staged rows to a stored fact and return the business dates that this changed.

    A date changes when it gains a row or when one of its rows is replaced, so
    a row that moves to another date changes both. The fact's mark moves on
    only after all dates are in place. If a run stops before that, the next one
    starts from the same mark, leaves out what the stopped run had added, and
    ends with the same rows.
    """
    noted = store.properties("marts", fact).get(LOADED_UNTIL) if store.exists("marts", fact) else None
    if noted is None:
        _write_fact(store, fact, _transform(fact, store, _input_for(fact, store, {})))
        return _dates(store.read("marts", fact), fact)
    mark = datetime.fromisoformat(noted)
    newer = _newer_than(_input_for(fact, store, {}), fact, mark)
    if _nothing_in(newer):
        return []
    delta = _transform(fact, store, newer).checkpoint(eager=True)
    stored, stamp, key = store.read("marts", fact), F.col(STAMP_COLUMN[fact]), list(MODEL_KEYS[fact])
    unfinished = stored.where(stamp > ntz_literal(mark))
    day = marts.FACT_CLUSTER_KEYS[fact][0]
    replaced = (stored.select(*_places(fact)).join(delta.select(*key).distinct(), key, "left_semi")
                .checkpoint(eager=True))
    touched = _dates(delta.select(day).union(replaced.select(day)).union(unfinished.select(day)), fact)
    if touched:
        known = F.col(day).isin([d for d in touched if d is not None])
        complete = stored.where((stamp <= ntz_literal(mark)) | stamp.isNull())
        changed = complete.where(known | F.col(day).isNull() if None in touched else known)
        store.replace_partitions(_merge_by_date(fact, changed, replaced, delta), "marts", fact, day, touched)
        _note_loaded(store, fact, delta.agg(F.max(stamp)).first()[0])
    return touched


def _dates(rows: DataFrame, fact: str) -> list[date | None]:
    """The business dates in ``rows``: as many values as there are days, whatever the number of rows."""
    return [r[0] for r in rows.select(marts.FACT_CLUSTER_KEYS[fact][0]).distinct().collect()]


def build_model(store: TableStore, raw: Mapping[str, DataFrame], model: str, incremental: bool = True) -> bool:
    """Build or refresh one model; returns whether its table changed."""
    layer, inputs = LAYER[model], _input_for(model, store, raw)
    if model in marts.FACT_CLUSTER_KEYS:
        if incremental:
            return bool(refresh_fact(store, model))
        _write_fact(store, model, _transform(model, store, inputs))
        return True
    mark = store.high_water_mark(layer, model, STAMP_COLUMN[model]) if incremental else None
    newer = _newer_than(inputs, model, mark)
    if mark is not None and _nothing_in(newer):
        return False
    delta = _transform(model, store, newer)
    if mark is not None:
        # Persist the delta once in the shared checkpoint folder: its keys are
        # looked up and its rows are written, and its lineage stops here.
        delta = delta.checkpoint(eager=True)
        delta = upsert(store.read(layer, model), delta, MODEL_KEYS[model])
    store.write(delta, layer, model)
    return True


def build_all(store: TableStore, raw: Mapping[str, DataFrame], models: Iterable[str] = MODEL_ORDER,
              incremental: bool = True) -> dict[str, bool]:
    """Run the models in dependency order (staging, dimensions, facts).

    ``incremental=False`` is the full refresh: every model is rebuilt from
    all of its input.
    """
    models, changed = list(models), {}
    for layer in ("stg_", "dim_", "fact_"):
        # Models of one layer do not read each other, so their jobs share the cluster.
        names = [m for m in models if m.startswith(layer)]
        with ThreadPoolExecutor(max_workers=len(names) or 1) as pool:
            changed |= zip(names, pool.map(lambda m: build_model(store, raw, m, incremental), names))
    return {m: changed[m] for m in models}


def row_counts(store: TableStore, models: Iterable[str] = MODEL_ORDER) -> DataFrame:
    """One row per stored model with its row count, computed by Spark from the stored tables."""
    frames = [store.read(LAYER[m], m).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(m).alias("model"), "row_count") for m in models]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def high_water_marks(store: TableStore, models: Iterable[str] = MODEL_ORDER) -> DataFrame:
    """The load cursor of each stored model: its largest load stamp (NULL when empty)."""
    frames = [store.read(LAYER[m], m).agg(F.max(STAMP_COLUMN[m]).cast("timestamp_ntz")
                                          .alias("high_water_mark"))
              .select(F.lit(m).alias("model"), "high_water_mark") for m in models]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
