from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from tests.conftest import data_dir, spark_rows
from tributo.functions.ordered import nearest_value
from tributo.operators.history import item_versions, versioned_changes
from tributo.plans.incremental import item_change_store, merge_item_changes, stored_item_history
from tributo.sources.schemas import TABLE_DDL
from tributo.sources.tables import load_table
from pyspark.sql import functions as F

T0 = dt.datetime(2025, 1, 1)


def history(rows):
    """The history told one change at a time: {(item, valid_from): (state, valid_to)}."""
    standing = {}
    for r in rows:
        key = (r.item_id, r.changed_at)
        if key not in standing or r.landed_at > standing[key].landed_at:
            standing[key] = r
    out, running = {}, {}
    for (item, at), r in sorted(standing.items(), key=lambda x: x[0]):
        state = (r.seller_id, r.category_id, r.status, r.price, r.currency)
        start = running.get(item)
        if r.op != "DELETE" and start and out[start][0] == state:
            continue
        if start:
            out[start] = (out[start][0], at)
        running[item] = None
        if r.op != "DELETE":
            running[item] = (item, at)
            out[item, at] = (state, None)
    return out


def as_told(df):
    rows = df.collect()
    assert all(r.is_current == (r.valid_to is None) for r in rows)
    out = {(r.item_id, r.valid_from): ((r.seller_id, r.category_id, r.status, r.price, r.currency), r.valid_to) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_equals_changes_told_one_by_one(spark, scale):
    changes = load_table(spark, data_dir(scale), "item_change")
    want = history(changes.collect())
    assert as_told(item_versions(versioned_changes(changes))) == want and len(want) > 400


def changes_of(spark, *rows):
    """(item, op, price, hours until changed, hours until landed)."""
    return spark.createDataFrame(
        [(i, op, 1 if price else None, None, "ACTIVE", price and Decimal(price), None, T0 + dt.timedelta(hours=at), T0 + dt.timedelta(hours=landed))
         for i, op, price, at, landed in rows], TABLE_DDL["item_change"])


def test_late_corrected_and_repeated_changes_in_any_batches(spark, tmp_path):
    rows = [
        (1, "UPSERT", 10, 0, 1), (1, "UPSERT", 10, 24, 25), (1, "UPSERT", 12, 48, 49),
        (1, "UPSERT", 11, 24, 500),       # corrects the second, which then starts a version
        (1, "UPSERT", 10, 12, 400),       # late, without a difference
        (1, "DELETE", None, 72, 73), (1, "DELETE", None, 80, 81), (1, "UPSERT", 12, 96, 97), (1, "UPSERT", 12, 96, 97),
        (2, "DELETE", None, 5, 6), (2_000_000, "UPSERT", None, 7, 8), (2_000_000, "UPSERT", None, 9, 9), (2_000_000, "delete", None, 10, 11),
    ]
    everything = changes_of(spark, *rows)
    want = history(everything.collect())
    assert [k[1].day for k in sorted(want)] == [1, 2, 3, 5, 1] and len(want) == 5
    for turn in range(3):
        random.Random(turn).shuffle(rows)
        path = f"{tmp_path}/{turn}"
        for k, batch in enumerate((rows[:4], rows[4:5], rows[5:])):
            assert merge_item_changes(spark, path, changes_of(spark, *batch), f"b{k}")
            assert as_told(stored_item_history(spark, path)) == history(changes_of(spark, *rows[: (4, 5, 99)[k]]).collect())
        assert not merge_item_changes(spark, path, changes_of(spark, *rows[:4]), "b0")
        assert merge_item_changes(spark, path, changes_of(spark, *rows[:4]), "sent again")
        assert as_told(stored_item_history(spark, path)) == want


def test_a_batch_leaves_other_blocks_of_items_alone(spark, tmp_path):
    path = str(tmp_path)
    merge_item_changes(spark, path, changes_of(spark, (1, "UPSERT", 10, 0, 1), (2_000_000, "UPSERT", 10, 0, 1)), "first")
    merge_item_changes(spark, path, changes_of(spark, (2_000_001, "UPSERT", 10, 5, 6)), "second")
    parts = {r.batch_id: r.parts for r in item_change_store(spark, path).log().collect()}
    assert parts == {"first": ["0", "2"], "second": ["2"]}
    assert len(as_told(stored_item_history(spark, path))) == 3


def test_nearest_value_within_and_across_periods(spark):
    df = spark.createDataFrame([(1, 0, 1, "a"), (1, 0, 2, None), (1, 1, 11, None), (1, 1, 12, "b"), (1, 3, 31, None), (2, 3, 30, None)], "k int, p int, t int, v string")
    for after, want in ((False, [None, "a", "a", "a", None, "b"]), (True, ["b", "b", "b", None, None, None])):
        got = nearest_value(df, ["k"], "p", "t", F.col("v"), "found", after=after).orderBy("t").collect()
        assert [r.found for r in got] == want
    assert spark_rows(df.limit(0)) == []
