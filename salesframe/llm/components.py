"""Connected components of a graph given as a table of links.

Alternating star contraction: each round links every node's larger neighbours,
then its smaller ones, to the smallest node among them, until only stars are
left. Rounds grow with the logarithm of the graph, no node's links are gathered
in one place, and every round is stored so that lost executors cost little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.sources.tables import new_output_dir, write_table


def _stored(spark: SparkSession, df: DataFrame) -> tuple[DataFrame, tuple]:
    table = write_table(df, new_output_dir(spark, "components"))
    return table, tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b): the smallest node it reaches.

    Links have no direction and may repeat; a link of a node to itself, or with a
    null end, says nothing. Nodes without links are not returned.
    """
    spark = links.sparkSession
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, state = _stored(spark, edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        stars = edges.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges, new = _stored(spark, stars.where("a <> b").distinct())
        if new == state:
            break
        state = new
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
