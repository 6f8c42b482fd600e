"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.common import written


def _hang(links: DataFrame) -> DataFrame:
    """Links (node, root) with root < node, each once."""
    ends = links.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))
    return ends.where("node <> root").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the smallest of its component, which is the root.

    ``links`` has two columns of whole numbers. Every round hangs each node's larger neighbours
    on its smallest one, then each node's smaller neighbours likewise, until only stars are left.
    Minima are combined before each shuffle and rows of a node with many links are joined, not
    gathered, so such a node can be split over tasks.
    """
    now = written(_hang(links.toDF("node", "root").dropna()), "links")
    seen = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen:
            return now
        seen = state
        both = now.unionByName(now.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), "least")
        large = written(_hang(large.toDF("node", "root")), "links")
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node")
        hung = small.select("root", "least").unionByName(small.select(F.col("node").alias("root"), "least"))
        now = written(_hang(hung.toDF("node", "root")), "links")
