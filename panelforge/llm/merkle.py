"""Merkle trees over the rows of a table, with a proof for every row.

The leaves of a group are appended in order. A leaf's witness lists the siblings on its way to
the root. It starts empty; whenever a run of siblings is complete, the witnesses of all leaves
below it are extended. This streams: only the unfinished runs are open.

Leaves are dealt into aligned blocks, whole subtrees that tasks build apart from each other.
The roots of the blocks are then appended in the same way, in blocks again, until each group
has one root. The roots of the groups are the leaves of a last tree.
"""

from __future__ import annotations

import hashlib

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from panelforge.llm.stored import stored

HEX = 64  # characters of a digest


def digest(text: str) -> str:
    """SHA-256 in lower-case hex."""
    return hashlib.sha256(text.encode()).hexdigest()


class Tree:
    """A tree to which leaves are appended; nodes have up to ``arity`` children, at most ten.

    A witness is a text with one step for each level: the node's place among its siblings, the
    digests of the others from left to right, and a comma.
    """

    def __init__(self, arity: int):
        self.arity = arity
        self.witnesses: list[str] = []
        self.open: list[list[tuple[str, int]]] = [[]]  # for each level: digests and their first leaves

    def append(self, leaf: str) -> None:
        self.witnesses.append("")
        self._add(0, leaf, len(self.witnesses) - 1)

    def _add(self, level: int, node: str, first: int) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append((node, first))
        if len(self.open[level]) == self.arity:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        ends = [first for _, first in run[1:]] + [len(self.witnesses)]
        for place, ((_, first), end) in enumerate(zip(run, ends, strict=True)):
            step = f"{place}{''.join(node for i, (node, _) in enumerate(run) if i != place)},"
            for leaf in range(first, end):
                self.witnesses[leaf] += step
        self._add(level + 1, digest("".join(node for node, _ in run)), run[0][1])

    def close(self, height: int) -> str:
        """Complete the runs below ``height``, however short, and return the root there."""
        for level in range(height):
            if self.open[level]:
                self._complete(level)
        return self.open[height][0][0]


def tree_height(leaves: int, arity: int) -> int:
    """Levels above the leaves until one node remains; none for a single leaf."""
    height = 0
    while arity**height < leaves:
        height += 1
    return height


def placed(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``place``, from 0 by ``order`` within each ``group``, and ``total``, the group's rows.

    Rows are dealt into ranges, each range is numbered by itself, and the rows before it are
    added, so that no task needs a whole group. Rows equal in ``order`` follow each other.
    """
    ranges = stored(rows.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()), "ordered-rows")
    whole = Window.partitionBy(group)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy(group, "_range").agg(F.count("*").alias("_n"))
    sizes = sizes.select(group, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"), F.sum("_n").over(whole).alias("total"))
    inside = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order)) - 1
    numbered = ranges.withColumn("_at", inside).join(sizes, [group, "_range"])
    return numbered.withColumn("place", F.col("_start") + F.col("_at")).drop("_range", "_start", "_at")


def grow(nodes: DataFrame, group: str, arity: int, levels: int) -> DataFrame:
    """Add ``witness`` and ``root`` of each group's tree to ``nodes(group, place, total, node)``.

    A block has ``arity ** levels`` nodes. Other columns stay; ``block`` is each node's block.
    """
    size = arity**levels

    def attach(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        tree, total = Tree(arity), block["total"][0].as_py()
        for node in block["node"].to_pylist():
            tree.append(node)
        root = tree.close(levels if total > size else tree_height(total, arity))
        return block.append_column("witness", pa.array(tree.witnesses)).append_column("root", pa.array([root] * len(block)))

    dealt = nodes.withColumn("block", F.expr(f"place div {size}"))
    told = dealt.withColumns({"witness": F.lit(""), "root": F.lit("")}).schema
    grown = stored(dealt.groupBy(group, "block").applyInArrow(attach, told), "subtrees")
    if grown.where(F.col("total") > size).isEmpty():
        return grown
    blocks = grown.where(F.col("place") % size == 0).select(
        group, F.col("block").alias("place"), F.expr(f"(total + {size - 1}) div {size}").alias("total"), F.col("root").alias("node")
    )
    above = grow(blocks, group, arity, levels).select(group, F.col("place").alias("block"), F.col("witness").alias("_above"), F.col("root").alias("_root"))
    joined = grown.join(above, [group, "block"])
    return joined.withColumns({"witness": F.concat("witness", "_above"), "root": F.col("_root")}).drop("_above", "_root")


def prove(leaves: DataFrame, group: str, order: list[str], arity: int = 3, levels: int = 7) -> DataFrame:
    """Add ``subroot``, ``root`` and ``witness`` to ``leaves``, whose digests stand in ``leaf``.

    Leaves of a ``group`` follow ``order``, then their digests, and make one tree each; the
    trees' roots follow the order of the groups. Nulls come first in both. Equal rows are
    leaves of their own. An empty table stays empty.
    """
    key = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    kept = F.struct(*(F.col(c).alias(c) for c in leaves.columns)).alias("_row")
    names = [f"_order{i}" for i in range(len(order))]
    nodes = leaves.select(kept, key.alias("_group"), F.col("leaf").alias("node"), *(F.col(c).alias(n) for c, n in zip(order, names, strict=True)))
    trees = grow(placed(nodes, "_group", [*names, "node"]).drop(*names), "_group", arity, levels)
    roots = trees.where("place = 0").select("_group", F.col("root").alias("node"), F.lit(0).alias("_all"))
    last = grow(placed(roots, "_all", ["_group"]), "_all", arity, levels)
    last = last.select("_group", F.col("node").alias("subroot"), F.col("witness").alias("_last"), F.col("root").alias("_top"))
    # The last steps go to blocks first: a group may hold most rows, a block holds few.
    of_blocks = trees.where(F.col("place") % arity**levels == 0).select("_group", "block").join(last, "_group")
    whole = trees.join(of_blocks, ["_group", "block"])
    return whole.select("_row.*", "subroot", F.col("_top").alias("root"), F.concat("witness", "_last").alias("witness"))


def fold(leaf: str, witness: str) -> str:
    """The root that follows from a leaf and its witness."""
    for step in witness.split(",")[:-1]:
        split = 1 + HEX * int(step[0])
        leaf = digest(step[1:split] + leaf + step[split:])
    return leaf


@F.pandas_udf(StringType())
def folded_root(leaf: pd.Series, witness: pd.Series) -> pd.Series:
    """:func:`fold` for columns."""
    return pd.Series([fold(a, b) for a, b in zip(leaf, witness, strict=True)], dtype=object)


def siblings(witness: Column | str) -> Column:
    """The digests of a witness, one after another without the places."""
    return F.regexp_replace(witness, r"(^|,)\d?", "")


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 over columns: each ``-`` if null, else its bytes' number, a colon and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)
