"""A refresh leaves models without new rows alone: it looks for new load stamps and computes nothing else."""

import datetime as dt

import pytest

from shelfwise.plans import builds
from shelfwise.schemas import SALES
from shelfwise.session import new_workspace
from shelfwise.storage import TableStore


def test_a_model_without_new_rows_is_not_computed(spark, monkeypatch):
    # One made-up sale.
    sale = {"transaction_id": "a", "ingested_at": dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), "source_file": "s"}
    raw = {"sales": spark.createDataFrame([tuple(sale.get(n) for n in SALES.raw_schema.fieldNames())], SALES.raw_schema)}
    store, models = TableStore(spark, new_workspace(spark, "idle")), ["stg_sales", "fact_sales"]
    assert builds.build_all(store, raw, models) == {"stg_sales": True, "fact_sales": True}
    monkeypatch.setattr(builds, "_transform", lambda *_: pytest.fail("computed"))
    assert builds.build_all(store, raw, models) == {"stg_sales": False, "fact_sales": False}
