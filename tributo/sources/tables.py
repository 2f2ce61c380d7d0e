"""Typed scans of the landed warehouse tables.

A table is read with its declared schema rather than an inferred one. Before the scan the
stored Parquet footer schema is compared with the declaration, so a renamed column or a
changed type stops the job instead of silently turning into NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tributo.session import prepare
from tributo.sources.schemas import MODEL_TABLES, TABLE_DDL


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def declared_schema(name: str) -> StructType:
    schema = DataType.fromDDL(TABLE_DDL[name])
    assert isinstance(schema, StructType)
    return schema


def check_schema(stored: StructType, declared: StructType, name: str) -> None:
    """Raises SchemaMismatch on a missing column or a different type (nullability aside)."""
    stored_types = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored_types:
            problems.append(f"missing column {field.name}")
        elif stored_types[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {stored_types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def load_table(spark: SparkSession, root: str, name: str, verify: bool = True) -> DataFrame:
    """Reads one landed table under ``root`` with its declared schema."""
    prepare(spark)
    path = table_path(root, name)
    declared = declared_schema(name)
    if verify:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def load_tables(spark: SparkSession, root: str, names=MODEL_TABLES) -> dict[str, DataFrame]:
    """Several typed scans at once, keyed by table name."""
    return {name: load_table(spark, root, name) for name in names}


def model_table_inventory(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed table: its name, stored row count (repeats included), column count.

    Each count is a metadata-light aggregate over its own typed scan; the twelve results are
    stacked into one small frame.
    """
    parts = []
    for name in MODEL_TABLES:
        df = load_table(spark, root, name)
        parts.append(
            df.groupBy()
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(len(df.columns)).cast("int").alias("column_count"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
