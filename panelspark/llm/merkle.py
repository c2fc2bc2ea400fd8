"""Document fingerprints as hash trees over sections, paragraphs and sentences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.session import cut_lineage

SIZE_BITS = 16  # low bits of a leaf's key hold its length, up to 65,535 characters


def _parts(text: Column, border: str) -> Column:
    """Cut behind each border, so that the parts in a row are the text again."""
    return F.split(text, f"(?<={border})")


def _digest(children: Column) -> Column:
    return F.sha2(F.array_join(children, ","), 256)


def hash_tree(text: Column) -> Column:
    """Array of sections, each with ``digest`` and ``paragraphs``; each of these
    with ``digest`` and ``leaves``, one number for each sentence.

    Sections end at blank lines, paragraphs at line ends and sentences at end
    marks. Null counts as empty.
    """
    size = (1 << SIZE_BITS) - 1

    def leaf(sentence):
        return F.xxhash64(sentence).bitwiseAND(F.lit(-1 - size)).bitwiseOR(F.least(F.length(sentence), F.lit(size)).cast("long"))

    def paragraph(p):
        return F.struct(F.sha2(p, 256).alias("digest"), F.transform(_parts(p, "[.!?] "), leaf).alias("leaves"))

    def section(s):
        return F.transform(_parts(s, r"\n"), paragraph)

    sections = F.transform(_parts(F.coalesce(text, F.lit("")), r"\n\n"), section)
    return F.transform(sections, lambda ps: F.struct(_digest(F.transform(ps, lambda p: p.digest)).alias("digest"), ps.alias("paragraphs")))


def root(tree: Column) -> Column:
    """Fingerprint of a document: equal for equal texts only."""
    return _digest(F.transform(tree, lambda s: s.digest))


def leaves(tree: Column) -> Column:
    return F.flatten(F.transform(tree, lambda s: F.flatten(F.transform(s.paragraphs, lambda p: p.leaves))))


def changed_paragraphs(old: Column, new: Column) -> Column:
    """Where two trees differ: (section, paragraph) from 0 of each place whose
    digests differ. Only sections with different digests are gone into."""
    def within(i):
        a, b = F.get(old, i), F.get(new, i)
        last = F.greatest(F.coalesce(F.size(a.paragraphs), F.lit(0)), F.coalesce(F.size(b.paragraphs), F.lit(0))) - 1
        places = F.filter(F.sequence(F.lit(0), last), lambda j: ~F.get(a.paragraphs, j).digest.eqNullSafe(F.get(b.paragraphs, j).digest))
        return F.when(a.digest.eqNullSafe(b.digest), F.array().cast("array<struct<section:int,paragraph:int>>")).otherwise(
            F.transform(places, lambda j: F.struct(i.alias("section"), j.alias("paragraph"))))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.greatest(F.size(old), F.size(new)) - 1), within))


def likeness(a: Column, b: Column) -> Column:
    """Share of text, 0 to 1, in sentences that two leaf arrays have in common.
    A repeated sentence counts once; two empty documents are alike."""
    def weight(keys):
        return F.aggregate(keys, F.lit(0).cast("long"), lambda total, k: total + k.bitwiseAND(F.lit((1 << SIZE_BITS) - 1)))

    both = weight(F.array_distinct(a)) + weight(F.array_distinct(b))
    return F.when(both == 0, 1.0).otherwise(2.0 * weight(F.array_intersect(a, b)) / both)


def next_keys(keys: DataFrame) -> DataFrame:
    """``key`` and ``next``, the next larger key of the table; the smallest
    follows the largest. Keys are sorted over all partitions, and only the
    first key of each partition comes to the driver."""
    placed = cut_lineage(keys.repartitionByRange("key").withColumn("part", F.spark_partition_id()), "keys")
    firsts = sorted(placed.groupBy("part").agg(F.min("key")).collect())
    after = [F.lit(x) for (part, _), (_, first) in zip(firsts, firsts[1:] + firsts[:1]) for x in (part, first)]
    follows = F.create_map(*after)[F.col("part")] if after else F.lit(None).cast("long")
    return placed.select("key", F.coalesce(F.lead("key").over(Window.partitionBy("part").orderBy("key")), follows).alias("next"))


def with_next(docs: DataFrame, columns: list[str], id_col: str = "doc_id", block_ids: int = 256) -> DataFrame:
    """Each row with the given columns of the next row by ascending id, as
    ``next_<column>``; the first follows the last.

    Ids are whole numbers. Rows go to blocks of ``block_ids`` consecutive
    numbers, which bounds what a task sorts at once however the ids lie. The
    first row of each block is also sent to the block before it. Rows without
    an id are left out.
    """
    rows = docs.where(F.col(id_col).isNotNull()).withColumn("__block", F.floor(F.col(id_col) / block_ids)).withColumn("__guest", F.lit(False))
    heads = cut_lineage(rows.groupBy("__block").agg(F.min(id_col).alias("head")), "heads")
    order = cut_lineage(next_keys(heads.select(F.col("__block").alias("key"))), "blocks")
    guests = heads.join(order, heads["__block"] == order["next"]).select(F.col("head").alias(id_col), F.col("key").alias("__block"))
    guests = cut_lineage(guests, "guests")
    copies = rows.drop("__block", "__guest").join(guests, id_col).withColumn("__guest", F.lit(True))
    in_order = Window.partitionBy("__block").orderBy("__guest", id_col)
    both = rows.unionByName(copies.select(*rows.columns))
    return (both.select("*", *[F.lead(c).over(in_order).alias(f"next_{c}") for c in columns])
            .where(~F.col("__guest")).drop("__block", "__guest"))


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``fingerprint`` (the tree's root) and ``tree`` for every row."""
    return docs.select(id_col, hash_tree(F.col(text_col)).alias("tree")).select(id_col, root(F.col("tree")).alias("fingerprint"), "tree")
