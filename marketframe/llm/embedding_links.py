"""Near-duplicate embeddings by NN-descent: a neighbour graph refined through neighbours' neighbours.

Vectors meet first in small groups that lie on the same side of random planes. Then every
vector introduces its neighbours, and those that have it as theirs, to each other, and each keeps
the best it has met. A list full of links above the threshold is too short and may double in
every round. Rounds end when hardly any new link turns up; random vectors are then compared with
all others until enough of them have links, and missing links start another turn with new planes.
If links are still missing after many turns, that is an error. Where hardly any vector has a link,
this comparison grows with the square of the table. At last each
vector's links are counted exactly within its component, outside which it has none.

Only vectors of one label are compared. Vectors that are null or zero or hold null or non-finite
parts, and rows without label or id, link with nothing. Equal vectors of one label are one node.
Rows that share an id but not a vector count as one node, and an empty table gives an empty result. Other columns are
ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.llm.common import paired_blocks, whole_groups, written
from marketframe.llm.components import components
from marketframe.sources.tables import read_table

THRESHOLD = 0.93
NEIGHBOURS = 6
TABLES = 8
GROUP_ROWS = 64
BLOCK_ROWS = 2048
ROUNDS = 4
NEW_LINKS = 0.002
AUDITED = 2000
AUDITED_LINKED = 200
RECALL = 0.98
TURNS = 30

EDGES = "node long, neighbour long, similarity double"


def unit_rows(vectors) -> np.ndarray:
    """Stored vectors as rows of length one, in double precision."""
    x = np.frombuffer(b"".join(vectors), "<f4").reshape(len(vectors), -1).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, vector) with the vector as bytes, null if it can link with nothing."""

    def run(frames):
        for frame in frames:
            out = []
            for v in frame["embedding"]:
                x = np.array([np.nan if p is None else p for p in v] if v is not None else [], "<f4")
                out.append(x.tobytes() if len(x) and np.isfinite(x).all() and x.any() else None)
            ids, labels = frame["vec_id"].astype("Int64"), frame["label"].astype("Int64")
            yield pd.DataFrame({"vec_id": ids, "label": labels, "vector": out})

    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    return rows.mapInPandas(run, "vec_id long, label long, vector binary")


def _meetings(key: str, neighbours: int):
    """Each vector's best neighbours among groups of rows with one key, cut to GROUP_ROWS members."""

    def run(frames):
        for frame in frames:
            keys, nodes = frame[key].to_numpy(), frame["node"].to_numpy()
            place = np.arange(len(frame))
            new = np.concatenate([[True], keys[1:] != keys[:-1]])
            own = place - np.maximum.accumulate(np.where(new, place, 0))
            cuts = np.flatnonzero(own % GROUP_ROWS == 0).tolist()
            parts = []
            for a, b in zip(cuts, [*cuts[1:], len(frame)]):
                if b - a < 2:
                    continue
                x = unit_rows(frame["vector"].iloc[a:b])
                similar = x @ x.T
                similar[nodes[a:b, None] == nodes[None, a:b]] = -2
                best = np.argsort(-similar, axis=1)[:, : neighbours]
                found = np.take_along_axis(similar, best, 1)
                i, j = np.nonzero(found > -2)
                parts.append((nodes[a + i], nodes[a + best[i, j]], found[i, j]))
            if parts:
                node, neighbour, similarity = (np.concatenate(p) for p in zip(*parts))
                yield pd.DataFrame({"node": node, "neighbour": neighbour, "similarity": similarity})

    return run


def _best(edges: DataFrame, threshold: float, neighbours: int, links: int) -> DataFrame:
    """Each node's best neighbours, and up to ``links`` of them if they are above the threshold."""
    rank = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("similarity"), "neighbour"))
    ranked = edges.dropDuplicates(["node", "neighbour"]).withColumn("rank", rank)
    return ranked.where((F.col("rank") <= neighbours) | (F.col("similarity") >= threshold) & (F.col("rank") <= links)).drop("rank")


def first_meetings(nodes: DataFrame, seed: int, neighbours: int) -> DataFrame:
    """Edges among vectors on the same side of random planes, for several sets of planes."""
    planes = max(1, int(np.ceil(np.log2(max(2, nodes.count()) / GROUP_ROWS * 2))))

    def run(frames):
        for frame in frames:
            for size, part in frame.groupby(frame["vector"].str.len()):
                x = unit_rows(part["vector"])
                for t in range(TABLES):
                    sides = x @ np.random.default_rng([seed, t]).normal(size=(x.shape[1], planes)) > 0
                    bucket = (sides @ (1 << np.arange(planes))) * TABLES + t
                    yield part.assign(bucket=bucket, size=size)

    sides = nodes.select("node", "label", "vector").mapInPandas(run, "node long, label long, vector binary, bucket long, size long")
    keyed = sides.select("node", "vector", F.xxhash64("label", "size", "bucket").alias("bucket"))
    keyed = keyed.withColumn("salt", F.xxhash64("node", F.lit(seed)))
    # The salt parts a bucket that many near copies share over tasks, and mixes its groups.
    dealt = keyed.repartitionByRange("bucket", "salt").sortWithinPartitions("bucket", "salt")
    return dealt.mapInPandas(_meetings("bucket", neighbours), EDGES)


def introductions(graph: DataFrame, nodes: DataFrame, seed: int, neighbours: int) -> DataFrame:
    """Edges between the neighbours of every node, in both directions of the graph."""
    host = graph.select(F.col("node").alias("host"), F.col("neighbour").alias("node"))
    guests = host.unionByName(graph.select(F.col("neighbour").alias("host"), "node")).distinct()
    guests = guests.join(nodes.select("node", "vector"), "node").withColumn("salt", F.xxhash64("node", "host", F.lit(seed)))
    dealt = guests.repartitionByRange("host", "salt").sortWithinPartitions("host", "salt")
    return dealt.mapInPandas(_meetings("host", neighbours), EDGES)


def _missing(nodes: DataFrame, roots: DataFrame, threshold: float) -> float:
    """Mean share of a vector's true links whose ends the graph has not connected.

    Vectors are drawn slice by slice until enough of them have links or all have been drawn; each
    is compared with all others. Every linked vector counts the same, however many links it has.
    """
    named = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = written(named.select("node", "label", "vector", "root"), "named")
    slices = max(1, -(-named.count() // AUDITED))
    linked, lost = 0, 0.0
    for k in range(slices):
        sample = named.where(F.pmod(F.xxhash64("node"), F.lit(slices)) == k).toPandas()

        def run(frames, sample=sample):
            for frame in frames:
                for (label, size), part in frame.groupby([frame["label"], frame["vector"].str.len()]):
                    asked = sample[(sample["label"] == label) & (sample["vector"].str.len() == size)]
                    if len(asked):
                        near = unit_rows(asked["vector"]) @ unit_rows(part["vector"]).T >= threshold
                        near &= asked["node"].to_numpy()[:, None] != part["node"].to_numpy()
                        apart = near & (asked["root"].to_numpy()[:, None] != part["root"].to_numpy())
                        found = pd.DataFrame({"node": asked["node"], "true": near.sum(1), "lost": apart.sum(1)})
                        yield found[found["true"] > 0]

        found = named.mapInPandas(run, "node long, true long, lost long").groupBy("node")
        found = found.agg((F.sum("lost") / F.sum("true")).alias("share")).agg(F.count("share"), F.sum("share")).first()
        linked, lost = linked + found[0], lost + (found[1] or 0.0)
        if linked >= AUDITED_LINKED:
            break
    return lost / max(1, linked)


def neighbour_graph(nodes: DataFrame, threshold: float = THRESHOLD, neighbours: int = NEIGHBOURS) -> DataFrame:
    """(node, root) of all linked nodes of (node, label, vector), from an audited NN-descent."""
    graph, roots = None, None
    for turn in range(TURNS):
        met = first_meetings(nodes, turn, neighbours)
        links = neighbours
        graph = written(_best(met if graph is None else graph.unionByName(met), threshold, neighbours, links), "graph")
        count = graph.where(F.col("similarity") >= threshold).count()
        for step in range(ROUNDS):
            links *= 2
            met = introductions(graph, nodes, turn * ROUNDS + step, neighbours)
            graph = written(_best(graph.unionByName(met), threshold, neighbours, links), "graph")
            before, count = count, graph.where(F.col("similarity") >= threshold).count()
            if count - before <= NEW_LINKS * count:
                break
        joined = graph.where(F.col("similarity") >= threshold).select("node", "neighbour")
        if roots is not None:  # what earlier turns connected stays so, even if lists were cut since
            joined = joined.union(roots.select("node", "root"))
        roots = components(joined)
        missing = _missing(nodes, roots, threshold)
        if missing <= 1 - RECALL:
            return roots
    raise RuntimeError(f"after {TURNS} turns, {missing:.1%} of the audited vectors' links are still missing")


def count_links(members: DataFrame, threshold: float) -> DataFrame:
    """(node, linked): how many vectors of its component each node of (root, node, vector, copies) links with."""

    def run(frames):
        for frame in whole_groups(frames, "pair"):
            for _, pair in frame.groupby("pair"):
                own = pair["own"].to_numpy()
                sides = [pair[own == own.min()], pair[own == own.max()]]
                alone = pair["other"].iloc[0] == own[0] and own.min() == own.max()
                if own.min() == own.max() and not alone:
                    continue  # the block it should meet is empty
                for one, two in [sides] if alone else [sides, sides[::-1]]:
                    near = unit_rows(one["vector"]) @ unit_rows(two["vector"]).T >= threshold
                    near &= one["node"].to_numpy()[:, None] != two["node"].to_numpy()
                    yield pd.DataFrame({"node": one["node"], "linked": near @ two["copies"].to_numpy()})

    dealt = paired_blocks(members, "root", "node", BLOCK_ROWS).repartition("pair").sortWithinPartitions("pair")
    columns = dealt.select("pair", "own", "other", "node", "vector", "copies")
    return columns.mapInPandas(run, "node long, linked long").groupBy("node").agg(F.sum("linked").alias("linked"))


def linked_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of (vec_id, label, embedding)."""
    rows = written(usable(vectors), "vectors")
    good = "vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL"
    nodes = rows.where(good).groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    nodes = written(nodes, "nodes")
    roots = written(neighbour_graph(nodes, threshold), "roots")
    members = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    members = written(members, "members")
    linked = members.join(count_links(members, threshold), "node", "left")
    named = linked.select("label", "vector", "root", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("found"))
    found = rows.join(named, (rows["label"] == named["label"]) & (rows["vector"] == named["vector"]) & rows["vec_id"].isNotNull(), "left")
    component = F.coalesce("root", "vec_id")
    return found.select(
        "vec_id",
        F.coalesce("found", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def near_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Links and components of all stored embeddings at a cosine of 0.93 or more."""
    return linked_vectors(read_table(spark, base, "embeddings"))
