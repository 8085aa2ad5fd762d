"""Stream jobs survive stops and restarts without loss or repeats."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from tablelearn.plans import sms, streams
from tablelearn.sources import versions
from tablelearn.sources.baskets import latest_versions
from tablelearn.streaming import carts

SCHEMA = carts.CART_SCHEMA


def ts(day, minute=0):
    return dt.datetime(2025, 1, day, 12, minute)


# Cart rows made up for the test: cart 1 is corrected later, cart 2 is
# re-sent, cart 3 lands late, cart 4's latest version has no line.
BATCHES = [
    [(1, "S1", None, ts(1), ts(1, 1), "bread,milk"), (2, "S1", 7, ts(1), ts(1, 2), "eggs")],
    [(2, "S1", 7, ts(1), ts(1, 2), "eggs"), (1, "S1", None, ts(1), ts(2, 0), "bread,Bread,,eggs")],
    [(3, "S2", 8, ts(1), ts(9, 0), "milk"), (4, "S2", None, ts(2), ts(2, 5), "tea"), (4, "S2", None, ts(2), ts(3, 5), None)],
]


def write_files(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("errorifexists").parquet(f"{folder}/landing-{i}")


def test_ingest_and_counts_resume(spark, scratch):
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    write_files(spark, landing, BATCHES[:1])
    glob = "part-*.parquet"
    # The landing folder holds one sub-folder per delivery.
    first = carts.ingest(spark, landing + "/*", state, glob, files_per_batch=1)
    assert {r["cart_id"] for r in first.collect()} == {1, 2}
    for i, rows in enumerate(BATCHES[1:], start=1):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{landing}/landing-{i}")
    final = carts.ingest(spark, landing + "/*", state, glob, files_per_batch=1)
    everything = spark.createDataFrame([r for b in BATCHES for r in b], SCHEMA)
    expected = {tuple(r) for r in latest_versions(everything).collect()}
    assert {tuple(r) for r in final.collect()} == expected
    # Running again with nothing new changes nothing.
    again = carts.ingest(spark, landing + "/*", state, glob, files_per_batch=1)
    assert {tuple(r) for r in again.collect()} == expected


def test_daily_counts_retract_corrections(spark, scratch):
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    write_files(spark, landing, BATCHES[:2])
    carts.daily_item_counts(spark, landing + "/*", state, "part-*.parquet", files_per_batch=1)
    spark.createDataFrame(BATCHES[2], SCHEMA).coalesce(1).write.parquet(f"{landing}/landing-2")
    got = carts.daily_item_counts(spark, landing + "/*", state, "part-*.parquet", files_per_batch=1)
    got = {(r["day"], r["item"]): r["baskets"] for r in got.collect()}
    day1 = dt.date(2025, 1, 1)
    assert got == {(day1, "bread"): 1, (day1, "Bread"): 1, (day1, "eggs"): 2, (day1, "milk"): 1}


def test_upserts_in_any_order_and_again_give_the_same_table(spark, scratch, monkeypatch):
    monkeypatch.setattr(versions, "UPSERTS_PER_BASE", 2)
    monkeypatch.setattr(versions, "BUCKETS", 4)
    everything = spark.createDataFrame([r for b in BATCHES for r in b], SCHEMA)
    expected = {tuple(r) for r in latest_versions(everything).collect()}
    for name, order in {"forward": [0, 1, 2], "backward": [2, 1, 0], "again": [0, 1, 2, 0, 2, 1, 1]}.items():
        table = versions.VersionedTable(f"{scratch}/{name}", SCHEMA, "cart_id", "loaded_at")
        assert table.rows(spark).count() == 0
        for number, k in enumerate(order):
            table.upsert(spark.createDataFrame(BATCHES[k], SCHEMA), number)
        table.upsert(spark.createDataFrame(BATCHES[order[-1]], SCHEMA), len(order) - 1)  # as after a failure
        assert {tuple(r) for r in table.rows(spark).collect()} == expected
        assert {tuple(r) for r in table.rows(spark, before=1).collect()} == {tuple(r) for r in latest_versions(spark.createDataFrame(BATCHES[order[0]], SCHEMA)).collect()}
        few = spark.createDataFrame([(2,), (9,)], "cart_id bigint")
        assert {tuple(r) for r in table.rows(spark, only=few).collect()} == {r for r in expected if r[0] == 2}


def test_only_a_missing_folder_counts_as_empty(spark, scratch):
    assert versions.read_or_empty(spark, f"{scratch}/none", "a int", "part int").count() == 0
    with pytest.raises(AnalysisException):
        versions.read_or_empty(spark, "nosuchscheme:", "a int", "part int a")


def test_resumed_message_stream_keeps_its_model(spark, small_tables, scratch, monkeypatch):
    first = {tuple(r) for r in streams.sms_scoring(spark, small_tables, scratch).collect()}
    monkeypatch.setattr(sms, "fitted_model", None)  # fitting again would fail
    assert first and {tuple(r) for r in streams.sms_scoring(spark, small_tables, scratch).collect()} == first
