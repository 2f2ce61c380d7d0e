from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir, normalized_rows
from tributo.sources import clustering
from tributo.sources.tables import SchemaMismatch, load_table


def test_schema_mismatch_fails(spark):
    # A made-up table whose price column has the wrong type.
    folder = tempfile.mkdtemp(prefix="bad-table-")
    spark.createDataFrame([(1, "x")], "category_id string, category_name string").write.parquet(
        os.path.join(folder, "category.parquet"))
    with pytest.raises(SchemaMismatch):
        load_table(spark, folder, "category")


def test_missing_discount_column_defaults_to_zero(spark):
    from tributo.sources.writer import read_written, write_table

    lines = load_table(spark, data_dir("sf0.001"), "order_item").drop("discount_amount")
    target = tempfile.mkdtemp(prefix="warehouse-")
    write_table(lines, target, "order_item")
    back = read_written(spark, target, "order_item")
    assert back.where("discount_amount <> 0 OR discount_amount IS NULL").count() == 0


def test_clustering_handles_empty_tables_nulls_and_equal_keys(spark, tmp_path):
    df = spark.createDataFrame([(None, "é")] * 3 + [(1, None)] * 50 + [(2**40, "x" * 50)], "a long, b string")
    for k, part in enumerate((df, df.limit(0))):
        cuts = clustering.write_clustered(part, f"{tmp_path}/{k}", ["a", "b"], rows_per_file=10)
        stored = spark.read.schema("a long, b string").parquet(f"{tmp_path}/{k}")
        assert stored.exceptAll(part).isEmpty() and stored.count() == part.count()
        assert len(clustering.files_per_lookup(stored, ["a", "b"], cuts).collect()) == 2
