"""Prefix trie of conversations, built from digests of blocks of turns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.session import cut_lineage


def _root() -> Column:
    """Digest of no turns."""
    return F.struct(*[F.lit(0).cast("long").alias(name) for name in ("a", "b")])


def word_count(text: Column) -> Column:
    """Words between ASCII white space."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _prefixes(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str, cost: Column) -> DataFrame:
    """One narrow row per turn: ``conv``, ``depth`` from 1, ``node`` (128-bit digest
    of all turns up to it), ``cost`` and whether the conversation ends here."""
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv"), F.col(turn_col).alias("turn"), F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit(1), role, text).alias("y"), cost.alias("cost"))
    order = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "x", "y")
    placed = rows.withColumn("depth", F.row_number().over(order)).withColumn("end", F.lead(F.lit(True), 1, False).over(order) == F.lit(False))
    so_far = Window.partitionBy("conv").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    node = F.struct(*[F.bit_xor(F.xxhash64("depth", c)).over(so_far).alias(name) for c, name in (("x", "a"), ("y", "b"))])
    return placed.select("conv", "depth", node.alias("node"), "cost", "end")


def _nodes(prefixes: DataFrame, steps: int, block_turns: int) -> DataFrame:
    """``node``, ``depth``, ``conv``, ``n_convs``, ``cost`` and ``ups`` (ancestors 1, 2, 4 ... turns up) of every node but the root."""
    order = Window.partitionBy("conv").orderBy("depth")
    ups = F.array(*[F.when(F.col("depth") == 1 << i, _root()).otherwise(F.lag("node", 1 << i).over(order)) for i in range(steps)])
    turn = F.struct("depth", "node", "cost", ups.alias("ups"))
    blocks = (prefixes.select("conv", F.expr(f"(depth - 1) div {block_turns}").alias("block"), turn.alias("turn"))
              .groupBy("conv", "block").agg(F.array_sort(F.collect_list("turn")).alias("turns")))
    # Conversations that are alike up to the end of a block become one row.
    groups = blocks.groupBy(F.element_at("turns", -1)["node"].alias("digest")).agg(
        F.count("*").alias("n_convs"), F.min("conv").alias("conv"), F.any_value("turns").alias("turns"))
    groups = cut_lineage(groups.withColumn("before", F.col("turns")[0]["ups"][0]), "blocks")
    alone = groups.groupBy("before").agg(F.count("*").alias("siblings"), F.min("digest").alias("digest")).where("siblings = 1")
    each = F.explode("turns").alias("t")
    columns = ["t.node", "t.depth", "conv", "n_convs", "t.cost", "t.ups"]
    # A block without siblings is a chain, whose turns all have the same members. Others are refined turn by turn.
    chains = groups.join(alone.select("digest"), "digest", "left_semi").select("conv", "n_convs", each).select(*columns)
    refined = groups.join(alone.select("digest"), "digest", "left_anti").select("conv", "n_convs", each).select(*columns).groupBy("node").agg(
        F.min("depth").alias("depth"), F.min("conv").alias("conv"), F.sum("n_convs").alias("n_convs"), F.min("cost").alias("cost"), F.any_value("ups").alias("ups"))
    return chains.unionByName(refined)


def _subtree_sums(nodes: DataFrame, values: list[str], steps: int) -> DataFrame:
    """``node`` and each value summed over the node and all below it.

    After round i a node holds the sum down to 2^i - 1 turns below it, so the
    rounds grow with the logarithm of the longest conversation."""
    sums = nodes.select("node", "ups", *values)
    for i in range(steps):
        own = F.struct("node", "ups", *values)
        given = F.struct(F.get("ups", F.lit(i)).alias("node"), F.lit(None).cast(nodes.schema["ups"].dataType).alias("ups"), *values)
        sums = sums.select(F.explode(F.array(own, given)).alias("v")).select("v.*").where("node is not null").groupBy("node").agg(
            F.any_value("ups", True).alias("ups"), *[F.sum(v).alias(v) for v in values])
    return sums.drop("ups")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, *, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                text_col: str = "text", cost: Column | None = None, block_turns: int = 4) -> tuple[DataFrame, DataFrame]:
    """Share the beginnings of conversations.

    Every distinct sequence of first turns (role and text) is a node; its
    members are the conversations that start with it, and all belong to the
    root, of depth 0. Conversations are first grouped by the digests of whole
    blocks of ``block_turns`` turns; single turns are told apart only in blocks
    that have siblings.

    Returns two tables. The first has one row per node: ``node`` (its digest),
    ``parent``, ``conv_id`` (the smallest member), ``parent_conv_id``, ``depth``,
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children, in the
    node's subtree) and ``saved`` (what the subtree's repeated turns cost:
    ``cost``, by default the words of the text, times members less one). The
    second has ``conv_id`` and the ``node`` with which each conversation ends.

    Turns are put in order of ``turn_col``, nulls first, equal ones by digest;
    null roles and texts count as empty; rows without an id are left out.
    ``conversations`` lists ids that may have no turns; these end in the root.
    Without any conversation there is no node. A conversation is put in order by
    one task, which spills what it can't hold.
    """
    cost = word_count(F.coalesce(F.col(text_col), F.lit(""))) if cost is None else cost
    prefixes = cut_lineage(_prefixes(turns, id_col, turn_col, role_col, text_col, cost), "turns")
    listed = prefixes.where("end").select("conv", "node")
    if conversations is not None:
        ids = conversations.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("conv"), F.lit(None).cast(listed.schema["node"].dataType).alias("node"))
        listed = listed.unionByName(ids).groupBy("conv").agg(F.max("node").alias("node"))
    ends = cut_lineage(listed.select("conv", F.coalesce("node", _root()).alias("node")), "ends")
    n, first, deepest = ends.agg(F.count("*"), F.min("conv")).first() + prefixes.agg(F.coalesce(F.max("depth"), F.lit(0))).first()
    steps = deepest.bit_length()
    nodes = _nodes(prefixes, max(steps, 1), block_turns)
    top = ends.agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        _root().alias("node"), F.lit(0).alias("depth"), "conv", "n_convs", F.lit(0).cast("long").alias("cost"), F.array().cast(nodes.schema["ups"].dataType).alias("ups"))
    nodes = nodes.unionByName(top).withColumn("parent", F.get("ups", F.lit(0)))
    nodes = cut_lineage(nodes, "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    counted = cut_lineage(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "counted")
    sums = _subtree_sums(counted.select("node", "ups", F.when(F.col("n_children") == 0, 1).otherwise(0).alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("cost")).alias("saved")),
                         ["n_leaves", "saved"], steps)
    # First turns all hang on the root, whose smallest member is known, so they look themselves up instead.
    above = counted.select(F.col("node").alias("known"), F.col("conv").alias("known_conv"))
    found = counted.withColumn("asked", F.when(F.col("depth") > 1, F.col("parent")).otherwise(F.col("node"))).join(above, F.col("asked") == F.col("known"))
    parent_conv = F.when(F.col("depth") > 1, F.col("known_conv")).when(F.col("depth") == 1, F.lit(first))
    out = found.join(sums, "node").select("node", "parent", F.col("conv").alias("conv_id"), parent_conv.alias("parent_conv_id"), F.col("depth").cast("long").alias("depth"),
                                          "n_convs", "n_children", F.col("n_leaves").cast("long").alias("n_leaves"), "saved")
    return out, ends.withColumnRenamed("conv", "conv_id")
