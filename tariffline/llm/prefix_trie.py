"""The prefix trie of a table of conversations: what they share from their first turn on.

A node stands for a distinct sequence of first turns.  A conversation's turns lie side by
side in columns, so that one ROLLUP over these columns aggregates all its prefixes at
once.  Longer conversations go on in further rows; there the columns follow on from the
node that the row before ended at, which is part of the grouping.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffline.llm.batches import kept

# Turns that lie side by side in one row.
TURNS = 8
# Conversations whose ids differ only in so many low bits are listed together.
LIST_BITS = 14

_TURNS = [f"t{i}" for i in range(1, TURNS + 1)]

# Every prefix in one aggregation.  The grouping's NULLs stand for later turns; the level
# is the number of turns that a group keeps.
_PREFIXES = f"""
SELECT start, {", ".join(_TURNS)}, {TURNS} - bit_count(grouping_id()) AS level,
       min(conv_id) AS conv_id, count(*) AS n_convs, max(length) AS longest,
       sum(shared) - min_by(shared, conv_id) AS shared, sum(leaf) AS n_leaves
FROM {{rows}} GROUP BY start, ROLLUP({", ".join(_TURNS)})
"""


def _mark(turn: Column, depth: Column) -> tuple[Column, Column]:
    """Two 64-bit numbers of a turn at a depth; 0 where there is no turn."""
    return tuple(F.when(turn.isNotNull(), F.xxhash64(F.lit(salt), depth, turn["id"])).otherwise(F.lit(0).cast("long"))
                 for salt in (1, 2))


def _node(start: Column, turns: list[Column]) -> Column:
    """The node that ``turns``, where not NULL, lead to from ``start``."""
    marks = [_mark(turn, start["depth"] + i) for i, turn in enumerate(turns, 1)]
    return F.struct(*[reduce(lambda a, b: a.bitwiseXOR(b), [m[k] for m in marks], start[name]).alias(name)
                      for k, name in enumerate(("a", "b"))])


def _side_by_side(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, length, bytes, start, t1 ...``: a row for each ``TURNS`` turns of a conversation.

    ``length`` and ``bytes`` are the whole conversation's; ``start`` is the node before the
    row's turns with the bytes up to it.  A conversation without turns has one row.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat_ws(":", F.length(role), role, text), 256)
    own = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", F.struct(
        F.unhex(F.substring(digest, 1, 32)).alias("id"), F.octet_length(text).cast("long").alias("bytes")).alias("t1"))
    whole = Window.partitionBy("conv_id")
    in_order = whole.orderBy(F.asc_nulls_first("turn"), "t1")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    placed = own.withColumn("depth", F.row_number().over(in_order) - 1)
    a, b = _mark(F.col("t1"), F.col("depth") + 1)
    none = F.lit(0).cast("long")
    start = F.struct("depth", *[F.coalesce(value, none).alias(name) for name, value in (
        ("a", F.bit_xor(a).over(before)), ("b", F.bit_xor(b).over(before)),
        ("bytes", F.sum("t1.bytes").over(before)))])
    rows = placed.select(
        "conv_id", F.count("*").over(whole).alias("length"), F.sum("t1.bytes").over(whole).alias("bytes"),
        start.alias("start"), "t1", *[F.lead("t1", i).over(in_order).alias(f"t{i + 1}") for i in range(1, TURNS)],
    ).where(F.col("start.depth") % TURNS == 0)
    if conversations is None:
        return rows
    silent = (conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
              .join(own.select("conv_id"), "conv_id", "left_anti"))
    root = F.struct(F.lit(0).alias("depth"), none.alias("a"), none.alias("b"), none.alias("bytes"))
    return rows.unionByName(silent.select("conv_id", none.alias("length"), none.alias("bytes"), root.alias("start")),
                            allowMissingColumns=True)


def _nodes(rows: DataFrame) -> DataFrame:
    """All nodes, with what ``rows`` (of ``_side_by_side``, with shared and leaf) add up to."""
    found = rows.sparkSession.sql(_PREFIXES, rows=rows)
    turns = [F.col(t) for t in _TURNS]
    last = F.get(F.array(*turns), F.col("level") - 1)
    depth = (F.col("start.depth") + F.col("level")).cast("long")
    node = _node(F.col("start"), turns)
    mark = _mark(last, depth.cast("int"))
    up_to = F.col("start.bytes") + sum((F.coalesce(t["bytes"], F.lit(0)) for t in turns), F.lit(0))
    # Groups that end in no turn are shorter prefixes again, and later rows' starts are known from the rows before.
    return found.where(last.isNotNull() | ((F.col("level") == 0) & (F.col("start.depth") == 0))).select(
        node.alias("node"), F.struct(node["a"].bitwiseXOR(mark[0]).alias("a"), node["b"].bitwiseXOR(mark[1]).alias("b")).alias("parent"),
        depth.alias("depth"), "conv_id", "n_convs", (F.col("longest") == depth).alias("is_leaf"),
        (up_to - F.coalesce(last["bytes"], F.lit(0))).alias("before"), "shared", "n_leaves")


def _id_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: a digest of the ids in ``ends`` (node, conv_id), ascending, by comma.

    Ids are listed in bounded runs first; a task then reads the runs of a node one by one.
    """
    run = F.shiftright("conv_id", LIST_BITS)
    runs = ends.groupBy("node", run.alias("run")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids")).select(
        F.col("node.a").alias("a"), F.col("node.b").alias("b"), "run", F.array_join("ids", ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for at in range(0, len(batch), 100) for row in batch.slice(at, 100).to_pylist())
        done = []
        for (a, b), parts in groupby(rows, key=lambda row: (row["a"], row["b"])):
            found = hashlib.sha256(next(parts)["ids"].encode())
            for part in parts:
                found.update(b"," + part["ids"].encode())
            done.append({"a": a, "b": b, "ends_sha256": found.hexdigest()})
            if len(done) == 5000:
                yield pa.RecordBatch.from_pylist(done)
                done = []
        if done:
            yield pa.RecordBatch.from_pylist(done)

    return (runs.repartition("a", "b").sortWithinPartitions("a", "b", "run")
            .mapInArrow(digest, "a long, b long, ends_sha256 string")
            .select(F.struct("a", "b").alias("node"), "ends_sha256"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of ``turns`` (conv_id, turn, role, text).

    Turns follow ``turn``, NULL first; those that share it follow a digest of role and
    text.  NULL roles and texts are empty; a repeated row is a repeated turn; rows without
    a conv_id and other columns are left out.  ``conversations`` (conv_id) adds
    conversations that may have no turns.  Without any conversation there is no node.

    A node has: conv_id, the smallest conversation that begins with it; depth, its number
    of turns; parent_conv_id, the parent's conv_id; n_convs, the conversations that begin
    with it; n_children; n_leaves, childless nodes below it or itself; saved_tokens, the
    bytes of text that need not be stored again when equal prefixes below it, its own last
    turn included, are stored once; ends_sha256, a digest of the conversations that are
    exactly the node: their ids, ascending, joined by commas.
    """
    rows = kept(_side_by_side(turns, conversations))
    zero = F.lit(0).cast("long")
    # The smallest conversation of a node stores its text; up to its first own node, a
    # conversation shares it.  One that never comes first shares all of its text.
    owners = (_nodes(rows.withColumn("shared", zero).withColumn("leaf", zero))
              .groupBy("conv_id").agg(F.min("before").alias("shared"), F.max(F.col("is_leaf").cast("long")).alias("leaf")))
    told = rows.join(owners, "conv_id", "left").withColumns(
        {"shared": F.coalesce("shared", "bytes"), "leaf": F.coalesce("leaf", zero)})
    nodes = kept(_nodes(told))

    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    ends = rows.where(F.col("length") - F.col("start.depth") <= TURNS).select(
        _node(F.col("start"), [F.col(t) for t in _TURNS]).alias("node"), "conv_id")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(children, "node", "left").join(_id_digests(ends), "node", "left")
            .withColumn("parent", F.when(F.col("depth") > 0, F.col("parent"))).join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"),
                    "n_leaves", (F.col("shared") - (F.col("n_convs") - 1) * F.col("before")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
