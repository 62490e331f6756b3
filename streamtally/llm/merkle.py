"""Merkle manifest of a table: one root hash, and a proof per row that it belongs to it.

Rows are leaves. Each group of rows has a tree of its own, whose root (the
group's subroot) is a leaf of a tree over all groups. In either tree every
``FAN`` consecutive nodes become one parent, the hash of their hashes, until
one node remains.

A row's proof is the hashes of the siblings it meets on the way to the root.
It is found by pointer jumping: every node knows the siblings on the way to
some ancestor, and a join of the nodes with themselves appends those the
ancestor knows, which doubles the distance. So a tree of height h takes about
log2(h) joins, and no task ever walks a path.

When a join has hot keys (few ancestors far up, each with many leaves), its
other side is as short as the list of those ancestors, and Spark broadcasts it
by its size; where it is too long for that, the keys are many and spread.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.llm.storage import saved
from streamtally.operators.numbering import numbered

FAN = 8
# A node's id is its level above this many bits, and its place in the level.
_LEVEL_BITS = 48
# Levels of the tree over the groups are counted from here.
_TOP = 64


def record_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 (lowercase hex) of a row's values, told apart by their length in UTF-8.

    A null value is written ``-``, any other as its byte count, a colon and its text.
    """
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def with_proofs(rows: DataFrame, digest: Column, group: Column, order: Column) -> DataFrame:
    """Every row of ``rows`` with its proof in the manifest of the whole table.

    ``digest`` is the row's hash, a group's rows stand in the ``order`` given,
    and groups in the order of their value, nulls first. Rows of equal order
    stand in the order of their hashes; identical rows each get a place and a
    valid proof. Adds ``leaf``, ``subroot``, ``root`` and ``steps``, from the
    leaf upwards: the joined hashes of the siblings before and after the node.
    Columns of those names are replaced. A table with one row has that row's
    hash as its root and an empty proof; an empty table gives no rows.
    """
    spark = rows.sparkSession
    packed = rows.select(F.struct("*").alias("row"), digest.alias("digest"), group.alias("group"), order.alias("order"))
    leaves = numbered(packed, ["order", "digest"], ["group"], "node", "start", "width").select(
        "row", "node", "start", "width", "digest", (F.col("node") - F.col("start")).alias("place"))
    widest = leaves.agg(F.max("width")).first()[0]
    if widest is None:
        return _result(leaves.withColumns({"subroot": F.lit(""), "steps": F.lit(None).cast("array<struct<before: string, after: string>>")}),
                       rows.columns, "")

    links, subroots, height = _tree(leaves, widest, 0)
    joined = reduce(DataFrame.unionByName, [t.select("node", "start", "digest") for t in subroots])
    groups = numbered(joined, ["start"], rank="place", group_size="width").withColumn("start", F.lit(0).cast("long"))
    n_groups = groups.agg(F.max("width")).first()[0]
    top_links, roots, top_height = _tree(groups, n_groups, _TOP)
    root = roots[-1].first()["digest"]

    first = [leaves.where("width = 1").withColumns({"up": F.col("node"), "steps": F.array().cast("array<struct<before: string, after: string>>"),
                                                    "subroot": F.col("digest")})]
    first += [_steps(t).withColumn("subroot", F.lit(None).cast("string")) for t in links[:1]]
    proofs = reduce(DataFrame.unionByName, [t.select("row", "digest", "node", "up", "steps", "subroot") for t in first])
    nodes = [_steps(t).withColumn("subroot", F.lit(None).cast("string")) for t in links[1:]]
    nodes += [_steps(t).withColumn("subroot", F.col("digest") if i == 0 else F.lit(None).cast("string")) for i, t in enumerate(top_links)]
    if nodes:
        known = saved(reduce(DataFrame.unionByName, [t.select("node", "up", "steps", "subroot") for t in nodes]), "merkle-jumps")
        proofs, distance, reached = _jump(proofs, known), 1, 1
        while reached < height + top_height:
            far = F.shiftright("node", _LEVEL_BITS) >= 2 * distance
            known = saved(_jump(known.where(far), known), "merkle-jumps")
            distance *= 2
            proofs, reached = _jump(proofs, known), reached + distance
    return _result(proofs, rows.columns, root)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``steps``."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings_digest(steps: Column) -> Column:
    """SHA-256 of all sibling hashes of a proof, from the leaf upwards and left to right."""
    return F.sha2(F.concat_ws("", F.transform(steps, lambda step: F.concat(step["before"], step["after"]))), 256)


def _result(proofs: DataFrame, columns: Sequence[str], root: str) -> DataFrame:
    added = {"leaf": F.col("digest"), "subroot": F.coalesce("subroot", F.lit(root)), "root": F.lit(root), "steps": F.col("steps")}
    return proofs.select(*[F.col("row")[c].alias(c) for c in columns if c not in added], *[value.alias(name) for name, value in added.items()])


def _tree(nodes: DataFrame, widest: int, first_level: int) -> tuple[list[DataFrame], list[DataFrame], int]:
    """Build the trees above ``nodes`` level by level.

    Returns the linked nodes of each level, tables that together hold the
    last node of each tree, and the height of the highest tree.
    """
    levels, last = [], []
    while widest > 1:
        last.append(nodes.where("width = 1"))
        levels.append(saved(_linked(nodes.where("width > 1"), first_level + len(levels)), "merkle-level"))
        nodes = levels[-1].where(F.col("place") % FAN == 0).select(
            F.col("up").alias("node"), "start", F.expr(f"place div {FAN}").alias("place"),
            F.expr(f"(width + {FAN - 1}) div {FAN}").alias("width"), F.sha2(F.concat("digest", "after"), 256).alias("digest"))
        widest = -(-widest // FAN)
    return levels, [*last, nodes], len(levels)


def _linked(nodes: DataFrame, level: int) -> DataFrame:
    """Add the parent's id and the joined hashes of the siblings on either side."""
    run = F.expr(f"place div {FAN}")
    siblings = Window.partitionBy("start", run).orderBy("place")
    joined = F.collect_list("digest")
    return nodes.withColumns({
        "up": F.lit((level + 1) << _LEVEL_BITS) + F.col("start") + run,
        "before": F.concat_ws("", joined.over(siblings.rowsBetween(Window.unboundedPreceding, -1))),
        "after": F.concat_ws("", joined.over(siblings.rowsBetween(1, Window.unboundedFollowing)))})


def _steps(linked: DataFrame) -> DataFrame:
    return linked.withColumn("steps", F.array(F.struct("before", "after")))


def _jump(nodes: DataFrame, known: DataFrame) -> DataFrame:
    """Move every node's pointer on to where its ancestor's points; the root stays."""
    ahead = known.select(F.col("node").alias("_at"), F.col("up").alias("_up"), F.col("steps").alias("_steps"), F.col("subroot").alias("_subroot"))
    moved = {"up": F.coalesce("_up", "up"), "steps": F.when(F.col("_at").isNull(), F.col("steps")).otherwise(F.concat("steps", "_steps")),
             "subroot": F.coalesce("subroot", "_subroot")}
    return nodes.join(ahead, nodes["up"] == ahead["_at"], "left").select(*[moved.get(c, F.col(c)).alias(c) for c in nodes.columns])
