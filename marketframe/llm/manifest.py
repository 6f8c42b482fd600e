"""A hash tree over a table of documents, with each document's proof that it belongs to the tree.

A leaf is the hash of a document's values. Within a language, runs of eight leaves in id order are
hashed into a node, runs of eight nodes into the next, until one is left; the languages' last nodes are
joined into one root in the same way. A proof lists a leaf's siblings on every level, so the root can be
recomputed from the leaf and its proof alone, and differs if the document was changed.

Proofs are found by pointer jumping. Every node above the leaves knows its siblings and its parent. In
each round it looks up the node it points to, appends that one's siblings to its own and points to where
that one points, which doubles the distance. So a tree of any height takes few joins. The leaves, seven
eighths of all nodes, join last, to their parents' finished proofs.

Null ids and null languages come first. Documents with equal ids lie side by side, in the order of their
hashes; each row is a leaf. Missing values hash differently from empty ones. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.llm.common import written

RUN = 8  # nodes hashed into one; a power of two
DIGITS = 64  # length of a hash as text
TOP = -1  # number of the tree over the languages' trees
NODE = ["tree", "level", "place"]
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def document_hash(**changed: Column) -> Column:
    """The hash of a document: each value with its length in bytes, ``-`` for null; ``changed`` replaces values."""

    def part(name):
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, FIELDS)), 256)


def numbered(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with ``place``, their number from 0 within ``group`` by ``order``; written as a table.

    Rows are sorted over all tasks at once. Each task numbers its own, and sums over the tasks before
    give the start, so a group of any size is spread over many tasks.
    """
    laid_out = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    laid_out = written(laid_out.withColumn("_at", F.monotonically_increasing_id()), name)
    task = F.shiftright("_at", 33)
    parts = laid_out.groupBy(F.col(group).alias("_group"), task.alias("_task")).agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    before = Window.partitionBy("_group").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_group", "_task", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_start"))
    found = laid_out.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (task == F.col("_task")))
    return found.withColumn("place", F.col("_at") + F.col("_start")).drop("_group", "_task", "_start", "_at")


def _levels(nodes: DataFrame, name: str) -> DataFrame:
    """All nodes above the given ones (tree, height, place, hash), each with its ``level`` and the ``run`` of hashes it was made of."""
    found = nodes.where("false").select("tree", "height", "place", F.lit("").alias("run"), F.lit(0).alias("level"), "hash")
    level, top = 0, nodes.agg(F.max("height")).first()[0] or 0
    while level < top:
        level += 1
        run = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "hash"))), lambda x: x["hash"]), "")
        place = F.shiftright("place", RUN.bit_length() - 1).alias("place")
        nodes = nodes.where(F.col("height") >= level).groupBy("tree", "height", place).agg(run.alias("run"))
        nodes = written(nodes.select("*", F.lit(level).alias("level"), F.sha2("run", 256).alias("hash")), name)
        found = found.unionByName(nodes)
    return found


def _height(count: str) -> Column:
    """Levels above so many leaves: the digits of the last one's number in base eight, none for a single leaf."""
    return F.when(F.col(count) == 1, 0).otherwise(F.length(F.conv((F.col(count) - 1).cast("string"), 10, RUN)))


def _step(run: str, child: Column) -> Column:
    """A child's siblings in its run, to its left and to its right."""
    at = (child * DIGITS).cast("int")
    return F.struct(F.substring(run, F.lit(1), at).alias("left"), F.substring(run, at + DIGITS + 1, F.lit(DIGITS * RUN)).alias("right"))


def _to_parents(levels: DataFrame) -> DataFrame:
    """Each child in the given nodes' runs, with its siblings and a pointer to its parent."""
    last = F.length("run") / DIGITS - 1
    rows = levels.select("tree", "level", "place", "run", F.explode(F.sequence(F.lit(0), last.cast("int"))).alias("child"))
    return rows.select(
        "tree", (F.col("level") - 1).alias("level"), (F.col("place") * RUN + F.col("child")).alias("place"),
        F.struct(*NODE).alias("to"), F.array(_step("run", F.col("child"))).alias("path"),
    )


def _proofs(edges: DataFrame, root: Column, height: int) -> DataFrame:
    """``edges`` followed to the root, by one self-join per doubling of the distance up to ``height``."""
    distance = 1
    while distance < height:
        # What lies this far above a node is at a higher level than that, or in the top tree.
        ahead = edges.where((F.col("tree") == TOP) | (F.col("level") > distance))
        ahead = ahead.select(F.struct(*NODE).alias("at"), F.col("to").alias("next"), F.col("path").alias("rest"))
        moved = edges.where(F.col("to") != root).join(ahead, F.col("to") == F.col("at"))
        moved = moved.select(*NODE, F.col("next").alias("to"), F.concat("path", "rest").alias("path"))
        edges = written(moved.unionByName(edges.where(F.col("to") == root)), "proofs")
        distance *= 2
    return edges


def with_proofs(leaves: DataFrame) -> DataFrame:
    """``leaves`` (doc_id, lang, leaf and any others) with ``subroot``, ``root`` and ``path``.

    ``subroot`` is the last node of the leaf's language. ``path`` holds, level by level from the leaf to
    the root, the hashes to the ``left`` and to the ``right``. Columns of ``leaves`` with these three
    names are replaced.
    """
    names = [c for c in leaves.columns if c not in ("subroot", "root", "path")]
    rows = written(leaves.select("lang", "doc_id", F.col("leaf").alias("hash"), F.struct(*names).alias("row")), "leaves")
    rows = numbered(rows, "lang", ["doc_id", "hash"], "leaves")
    langs = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).withColumn("all", F.lit(0))
    trees = numbered(langs, "all", ["lang"], "languages")
    trees = trees.select(F.col("lang").alias("_lang"), F.col("place").alias("tree"), _height("n").alias("height"))
    nodes = rows.join(trees, F.col("lang").eqNullSafe(F.col("_lang"))).select("tree", "height", "place", "hash", "row")

    levels = _levels(nodes.drop("row"), "nodes")
    subroots = nodes.where("height = 0").select("tree", "hash").unionByName(levels.where("level = height").select("tree", "hash"))
    subroots = written(subroots, "subroots")
    n_trees, top_height = subroots.count(), 0
    while RUN**top_height < n_trees:
        top_height += 1
    tops = subroots.select(
        F.lit(TOP).cast("long").alias("tree"), F.lit(top_height).alias("height"), F.col("tree").alias("place"), "hash"
    )
    upper = _levels(tops, "top-nodes")
    last = (upper.where("level = height") if top_height else tops).select("hash").first()

    def node(tree, level, place) -> Column:
        return F.struct(F.lit(tree).cast("long").alias("tree"), F.lit(level).cast("int").alias("level"), F.lit(place).cast("long").alias("place"))

    root, nothing = node(TOP, top_height, 0), F.array().cast("array<struct<left:string,right:string>>")
    ends = levels.where("level = height").select(*NODE, node(TOP, 0, F.col("tree")).alias("to"), nothing.alias("path"))
    itself = leaves.sparkSession.range(1).select(root.alias("to"), nothing.alias("path")).select("to.*", "to", "path")
    edges = _to_parents(levels.where("level > 1")).unionByName(ends).unionByName(_to_parents(upper)).unionByName(itself)
    height = (levels.agg(F.max("height")).first()[0] or 0) + top_height
    proofs = _proofs(written(edges, "edges"), root, height)

    # Parents of leaves: first-level nodes, or the top tree's leaf where a language has one document.
    runs = levels.where("level = 1").select(*NODE, "run")
    parents = proofs.where((F.col("level") == 1) | (F.col("tree") == TOP)).join(runs, NODE, "left")
    own_tree = F.when(F.col("tree") == TOP, F.col("place")).otherwise(F.col("tree"))
    own_tree = parents.select(F.struct(*NODE).alias("parent"), own_tree.alias("tree"), "run", F.col("path").alias("above"))
    parents = own_tree.join(subroots.withColumnRenamed("hash", "subroot"), "tree").drop("tree")
    parent = F.when(F.col("height") == 0, node(TOP, 0, F.col("tree"))).otherwise(node(F.col("tree"), 1, F.floor(F.col("place") / RUN)))
    found = nodes.withColumn("parent", parent).join(parents, "parent")
    path = F.when(F.col("run").isNull(), F.col("above")).otherwise(F.concat(F.array(_step("run", F.col("place") % RUN)), "above"))
    return found.select("row.*", "subroot", F.lit(last and last[0]).cast("string").alias("root"), path.alias("path"))


def folded(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that a leaf and its proof lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda found, step: F.sha2(F.concat(step["left"], found, step["right"]), 256))


def proof_hash(path: Column | str = "path") -> Column:
    """One hash over all siblings of a proof."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)
