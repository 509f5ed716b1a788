"""Connected components of a link table, in rounds of joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwatch.sources.tables import checkpoint_root


def ready_for_checkpoints(spark: SparkSession) -> None:
    """Make checkpoint() use the shared folder that spark.checkpoint.dir names."""
    folder = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest node reached.

    Each round first points every neighbour of a node that is larger than it
    to the smallest neighbour, then does the same for the smaller ones. Long
    chains shrink by a factor each time, and no node's neighbours are ever
    gathered in one row. Links with a null end or to themselves are ignored.
    """
    ready_for_checkpoints(links.sparkSession)
    stars = links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct().checkpoint()
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root")), F.count_distinct("node")).first()
        if state[0] == state[2] and not _has_chain(stars) or state == seen:
            return stars.select("node", F.col("root").alias("component"))
        seen = state
        both = stars.union(stars.select("root", "node"))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).select(
            F.col("node").alias("centre"), F.least("node", "low").alias("low"))
        larger = both.where("root > node").join(lowest, F.col("node") == F.col("centre")).select(
            F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        lowest = larger.groupBy("node").agg(F.min("root").alias("low")).withColumnRenamed("node", "centre")
        smaller = larger.join(lowest, F.col("node") == F.col("centre")).select(
            F.when(F.col("root") == F.col("low"), F.col("node")).otherwise(F.col("root")).alias("node"),
            F.col("low").alias("root"))
        stars = smaller.distinct().checkpoint()


def _has_chain(stars: DataFrame) -> bool:
    """Whether some root hangs under another node."""
    roots = stars.select(F.col("root").alias("node")).distinct()
    return not stars.join(roots, "node", "left_semi").isEmpty()
