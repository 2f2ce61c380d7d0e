"""A table replaced by versions: write the new version's folders, then switch to them.

Layout under the table's folder::

    v=00000001/ ...              data written by commit 1
    v=00000002/_part=<value>/    (partitioned tables) only the partitions commit 2 rewrote
    _commits/                    append-only log: version, batch_id, parts, committed_at

A reader takes, for each partition, the latest committed version that wrote it (an
unpartitioned table is one partition). A writer first writes the new version completely and
only then appends its commit record, so a crash in between leaves an unreferenced folder that
the rerun of the same batch overwrites. Batch ids in the log make a replayed batch a no-op.

Partitioning by a value that follows arrival time (such as the order month) keeps a batch's
rewrite to the partitions it touches instead of the whole table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "version BIGINT, batch_id STRING, parts ARRAY<STRING>, committed_at TIMESTAMP"
PART = "_part"
WHOLE = "*"
NO_VALUE = "none"  # partition of the rows whose partition value is NULL


def part_text(column: str | Column) -> Column:
    """A partition value as the text that names its folder."""
    return F.coalesce((F.col(column) if isinstance(column, str) else column).cast("string"), F.lit(NO_VALUE))


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema_ddl: str, partition_by: str | Column | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema_ddl = schema_ddl
        self.partition_by = partition_by

    def log(self) -> DataFrame:
        """The commit log: one row per merged batch. It grows for ever, so it is never collected whole."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.path}/_commits")
        except AnalysisException:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def current_version(self) -> int:
        return self.log().agg(F.max("version")).first()[0] or 0

    def has_batch(self, batch_id: str) -> bool:
        return not self.log().where(F.col("batch_id") == batch_id).isEmpty()

    def version_path(self, version: int) -> str:
        return f"{self.path}/v={version:08d}"

    def _manifest(self) -> dict[str, int]:
        """Partition value -> latest version that wrote it."""
        written = self.log().select(F.explode("parts").alias("part"), "version")
        return {r.part: r.version for r in written.groupBy("part").agg(F.max("version").alias("version")).collect()}

    def _empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema_ddl)

    def read(self, parts: list[str] | None = None) -> DataFrame:
        """The current rows (of ``parts`` only, when given); empty before any commit."""
        manifest = self._manifest()
        if not manifest:
            return self._empty()
        if self.partition_by is None:
            return self.spark.read.schema(self.schema_ddl).parquet(self.version_path(manifest[WHOLE]))
        wanted = manifest if parts is None else {p: v for p, v in manifest.items() if p in set(parts)}
        paths = [f"{self.version_path(v)}/{PART}={p}" for p, v in sorted(wanted.items())]
        if not paths:
            return self._empty()
        return self.spark.read.schema(self.schema_ddl).parquet(*paths)

    def part_values(self, df: DataFrame) -> list[str]:
        """Distinct partition values present in ``df`` (one small row per partition)."""
        return sorted(r[0] for r in df.select(part_text(self.partition_by)).distinct().collect())

    def commit(self, df: DataFrame, batch_id: str, parts: list[str] | None = None) -> int:
        """Writes ``df`` as the next version and records it; returns the new version number.

        For a partitioned table ``df`` must hold the complete new content of ``parts`` (the
        partitions being replaced); other partitions keep their current version.
        """
        version = self.current_version() + 1
        target = self.version_path(version)
        if self.partition_by is None:
            df.write.mode("overwrite").parquet(target)
            parts = [WHOLE]
        else:
            parts = sorted(set(parts if parts is not None else self.part_values(df)))
            # Range partitioning on (partition, first column) spreads a large partition over
            # several tasks while each task writes into few partition folders.
            (
                df.withColumn(PART, part_text(self.partition_by))
                .repartitionByRange(PART, df.columns[0])
                .write.mode("overwrite")
                .partitionBy(PART)
                .parquet(target)
            )
            written = set()
            try:
                # Partition discovery may type the values (dates, numbers); compare their text.
                written = {str(r[0]) for r in self.spark.read.parquet(target).select(PART).distinct().collect()}
            except AnalysisException:
                pass
            for p in parts:
                if p not in written:
                    self._empty().write.mode("overwrite").parquet(f"{target}/{PART}={p}")
        self.spark.createDataFrame(
            [(version, batch_id, parts)], "version BIGINT, batch_id STRING, parts ARRAY<STRING>"
        ).withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(
            f"{self.path}/_commits"
        )
        return version
