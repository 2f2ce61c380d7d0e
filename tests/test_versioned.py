from __future__ import annotations

import tempfile

from tributo.sources.versioned import VersionedTable

DDL = "k BIGINT, v STRING, m STRING"


def test_partitioned_commits_replace_only_their_parts(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="vt-"), DDL, partition_by="m")
    first = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, "c", "z")], DDL)
    table.commit(first, "b1")
    # Rewrite x (changed) and y (now empty); z keeps its first version.
    table.commit(spark.createDataFrame([(1, "A", "x")], DDL), "b2", parts=["x", "y"])
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "A", "x"), (3, "c", "z")]
    assert sorted(tuple(r) for r in table.read(["z"]).collect()) == [(3, "c", "z")]
    assert table.has_batch("b2") and not table.has_batch("b3")
    assert sorted(r.version for r in table.log().collect()) == [1, 2]


def test_whole_table_versions(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="vt-"), DDL)
    assert table.read().count() == 0
    table.commit(spark.createDataFrame([(1, "a", "x")], DDL), "b1")
    table.commit(spark.createDataFrame([(2, "b", "y")], DDL), "b2")
    assert [tuple(r) for r in table.read().collect()] == [(2, "b", "y")]


def test_rows_without_a_partition_value_survive_a_merge(spark, tmp_path):
    import datetime as dt

    from tributo.plans.incremental import merge_reconciliation_batch, stored_reconciliation
    from tributo.sources.schemas import TABLE_DDL

    t = dt.datetime(2025, 3, 4)
    rows = lambda *r: spark.createDataFrame(list(r), TABLE_DDL["purchase_order"])
    empty = {n: spark.createDataFrame([], TABLE_DDL[n]) for n in ("payment", "invoice")}
    merge_reconciliation_batch(spark, str(tmp_path), "one", purchase_order=rows((1, 5, 6, "PLACED", None, t), (2, 5, 6, "PLACED", t, t)), **empty)
    merge_reconciliation_batch(spark, str(tmp_path), "two", purchase_order=rows((3, 5, 6, "PLACED", None, t)), **empty)
    assert sorted(r["order_id"] for r in stored_reconciliation(spark, str(tmp_path)).collect()) == [1, 2, 3]


def test_a_table_landed_again_without_a_column_is_refused(spark, tmp_path):
    import pytest

    from tributo.sources.schemas import TABLE_DDL
    from tributo.sources.tables import SchemaMismatch, load_table

    path = f"{tmp_path}/category.parquet"
    df = spark.createDataFrame([], TABLE_DDL["category"])
    df.write.parquet(path)
    load_table(spark, str(tmp_path), "category")
    df.drop("parent_id").write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatch):
        load_table(spark, str(tmp_path), "category")


def test_a_batch_leaves_blocks_it_does_not_touch(spark, tmp_path):
    import datetime as dt

    from tributo.plans.incremental import (
        ORDERS_PER_BLOCK, merge_latest_orders, merge_reconciliation_batch, order_store, stored_reconciliation,
    )
    from tributo.sources.schemas import TABLE_DDL

    far = 5 * ORDERS_PER_BLOCK
    order = lambda k, month: spark.createDataFrame(
        [(k, 5, 6, "PLACED", dt.datetime(2025, month, 4), dt.datetime(2025, month, 4))], TABLE_DDL["purchase_order"])

    table = str(tmp_path / "orders")
    merge_latest_orders(spark, table, order(1, 3), "one")
    merge_latest_orders(spark, table, order(far, 4), "two")
    files = {f.split("/v=")[1].split("/part-")[0] for f in order_store(spark, table).read().inputFiles()}
    assert files == {"00000001/_part=0", "00000002/_part=5"}
    assert sorted(r["order_id"] for r in order_store(spark, table).read().collect()) == [1, far]

    # The second batch works although the first one's raw rows can no longer be read.
    root = str(tmp_path / "reconciliation")
    merge_reconciliation_batch(spark, root, "one", purchase_order=order(1, 3))
    for part in (tmp_path / "reconciliation/raw/purchase_order/batch_id=one/block=0").glob("part-*"):
        part.write_text("made unreadable for the test")
    merge_reconciliation_batch(spark, root, "two", purchase_order=order(far, 4))
    assert sorted(r["order_id"] for r in stored_reconciliation(spark, root).collect()) == [1, far]
