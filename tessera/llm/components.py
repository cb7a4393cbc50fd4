"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import run_dir


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Link every node's larger (or else its smaller) neighbours to the smallest node around it."""
    if large:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = edges.groupBy("a").agg(F.min("b").alias("least"))
    around = around.select(F.col("a").alias("center"), F.least("a", "least").alias("least"))
    met = edges.join(around, edges.a == around.center)
    if large:
        return met.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = around.select(F.col("center").alias("a"), F.col("least").alias("b"))
    return met.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").unionByName(own).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for every node of the edges ``a``-``b``.

    Alternating star steps move all edges towards the smallest node of their component, in a number of rounds that
    grows with the logarithm of its size. Each round is written to the shared folder, so losing an executor repeats one
    round at most.
    """
    spark, folder = edges.sparkSession, run_dir(edges.sparkSession, "components")
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    state, step = None, 0
    while True:
        edges.write.parquet(f"{folder}/{step}")
        edges = spark.read.parquet(f"{folder}/{step}")
        now = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == state or not now[0]:
            break
        state, step = now, step + 1
        edges = _stars(_stars(edges, large=True), large=False)
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
