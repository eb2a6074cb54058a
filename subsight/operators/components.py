"""Connected components of a large graph of links, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.session import materialize


def _star(links: DataFrame, keep_larger: bool) -> DataFrame:
    """Link each node's neighbours to the smallest among them and itself.

    With ``keep_larger`` a node passes on its larger neighbours, else the
    smaller ones and itself. Alternating both shrinks every component to a star.
    """
    both = links.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))") if keep_larger else links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = both.join(lowest, "a")
    if keep_larger:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            lowest.select("a", F.col("low").alias("b")))
    return out.where("a <> b").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether each node has one link, to a node that has none."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into")))).alias("end"))
    return ends.groupBy("end.node").agg(F.sum("end.out").alias("out"), F.max("end.into").alias("into")).where("out > 1 OR out = into").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) but the roots; a root is the smallest node it is linked with."""
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    while True:  # the first round needs no check: links as they come are hardly ever settled, and a round leaves those as they are
        links = materialize(_star(_star(links, True), False), "links")
        if _settled(links):
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
