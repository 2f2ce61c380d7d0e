"""Connected components of a table of links, each named after its smallest member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributo.session import fresh_dir


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b).

    Each round every tree of parents hooks onto the smallest grandparent found across its links,
    and paths are halved, so the number of rounds grows with the logarithm of the longest chain.
    Only minima are grouped, which partial aggregation keeps small for nodes with many links. A
    round's parents are written to the shared folder, so a lost executor costs one round at most.
    """
    spark = links.sparkSession
    work = fresh_dir(spark, "components")
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both.where("a != b").distinct().write.parquet(f"{work}/links")
    edges = spark.read.parquet(f"{work}/links")
    edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")) \
        .select("node", F.least("node", "b").alias("parent")).write.parquet(f"{work}/0")
    k = 0
    while True:
        f = spark.read.parquet(f"{work}/{k}")
        up = f.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
        tree = f.join(up, "parent")  # node, parent, grand
        near = edges.join(tree.select(F.col("node").alias("b"), "grand"), "b").groupBy("a").agg(F.min("grand").alias("grand"))
        hooks = near.join(f.withColumnRenamed("node", "a"), "a")
        offers = (
            tree.select("node", F.col("grand").alias("to"))
            .union(hooks.select("a", "grand"))
            .union(hooks.select("parent", "grand"))
        )
        k += 1
        offers.groupBy("node").agg(F.min("to").alias("parent")).write.parquet(f"{work}/{k}")
        after = spark.read.parquet(f"{work}/{k}")
        if after.join(f, ["node", "parent"], "left_anti").isEmpty():
            return after.withColumnRenamed("parent", "component")
