"""Near-duplicate documents by 64-bit SimHash fingerprints and BK-trees."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from panelspark.llm.components import component_roots
from panelspark.session import cut_lineage

BITS = 64
CHUNK = 32_768  # hashes whose bits are counted at once, within 16-bit sums


def fingerprint(text: bytes | None, shingle_words: int = 4, seed: int = 42) -> int:
    """SimHash of one UTF-8 text as a signed 64-bit number.

    A-Z is lower-cased, words are runs without ASCII white space. Every
    shingle counts, repeats included; a text of fewer words is one shingle; a
    text without words gives zero. A bit is 1 if it is set in over half the
    shingle hashes.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], seed) for s, e in spans], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[at : at + CHUNK].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint_column(text, shingle_words: int = 4, seed: int = 42):
    """Column of fingerprints of a text column; null counts as empty."""

    @pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words, seed) for t in texts], dtype="int64")

    return of(text.cast("binary"))


class BKTree:
    """Fingerprints in a tree whose children are keyed by their Hamming
    distance to the parent; found members are taken out, and branches without
    members are no longer entered."""

    def __init__(self, values: list[int]):
        self.values, self.parents, self.children, self.left = [], [], [], []
        for v in values:
            self._add(v)
        self.present = [True] * len(values)

    def _add(self, value: int) -> None:
        new, at = len(self.values), 0
        parent = -1
        while at is not None and at < new:
            self.left[at] += 1
            parent, distance = at, (self.values[at] ^ value).bit_count()
            at = self.children[at].get(distance)
        if parent >= 0:
            self.children[parent][distance] = new
        self.values.append(value)
        self.parents.append(parent)
        self.children.append({})
        self.left.append(1)

    def take(self, at: int) -> None:
        self.present[at] = False
        while at >= 0:
            self.left[at] -= 1
            at = self.parents[at]

    def take_near(self, value: int, radius: int) -> list[int]:
        """Take out and return the members within the radius of a value."""
        found, open_ = [], [0]
        while open_:
            at = open_.pop()
            if not self.left[at]:
                continue
            distance = (self.values[at] ^ value).bit_count()
            if distance <= radius and self.present[at]:
                found.append(at)
            for d, child in self.children[at].items():
                if abs(d - distance) <= radius:
                    open_.append(child)
        for at in found:
            self.take(at)
        return found


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """(member, first member of its group) within one shard: groups are what
    steps of at most ``radius`` bits connect. One link for each member, not one
    for each pair."""
    if len(values) == 2:
        a, b = values
        return [(b, a)] if (a ^ b).bit_count() <= radius else []
    tree, links = BKTree(values), []
    for first in range(len(values)):
        if tree.present[first]:
            tree.take(first)
            reached = [first]
            while reached:
                found = tree.take_near(values[reached.pop()], radius)
                links += [(values[x], values[first]) for x in found]
                reached += found
    return links


def _masks(radius: int) -> list[int]:
    """Bit masks of which at least one shows no difference between any two
    values that differ in at most ``radius`` bits: the bits form radius + 2
    blocks, so two blocks at least are equal."""
    edges = np.linspace(0, BITS, radius + 3).astype(int)
    blocks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    return [x | y for x, y in combinations(blocks, 2)]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def fingerprint_links(prints: DataFrame, radius: int = 4, shard_rows: int = 50_000) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits.

    ``prints`` has ``fingerprint``, without repeats, and ``first``, the smallest
    id that has it; ``a`` and ``b`` are structs of the two, so that the smallest
    node of a component names it. Fingerprints
    that are equal under a mask form a shard, which gets a BK-tree in the task
    that its key leads to. The trees' total size grows with the data, so they
    travel by shuffle and not through the driver. A shard of more than
    ``shard_rows`` members is cut into chunks, and each pair of chunks gets a
    tree: no task holds more than two chunks and no link is lost.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("mask"), F.lit(_signed(m)).alias("bits")) for i, m in enumerate(_masks(radius))])
    keyed = prints.select("fingerprint", "first", F.explode(masks).alias("m")).select(
        "fingerprint", "first", "m.mask", F.col("fingerprint").bitwiseAND(F.col("m.bits")).alias("key"))
    shared = keyed.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
    chunks = F.ceil(F.col("n") / shard_rows).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), chunks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), chunks - 1), lambda other: F.least(other, own) * chunks + F.greatest(other, own))
    dealt = keyed.join(shared, ["mask", "key"]).select("mask", "key", F.explode(pairs).alias("part"), "fingerprint", "first")
    by = ["mask", "key", "part"]

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            keys = frame[by].to_numpy()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            if not len(cuts):
                rest = frame
                continue
            yield links(frame, [0, *cuts.tolist()])
            rest = frame.iloc[cuts[-1] :]
        if rest is not None:
            yield links(rest, [0, len(rest)])

    def links(frame: pd.DataFrame, borders: list[int]) -> pd.DataFrame:
        values, firsts = frame["fingerprint"].to_numpy().view(np.uint64).tolist(), frame["first"].tolist()
        found = []
        for s, e in zip(borders, borders[1:]):
            if e - s > 1 and (near := shard_links(values[s:e], radius)):
                first = dict(zip(values[s:e], firsts[s:e]))
                found += [(first[a], _signed(a), first[b], _signed(b)) for a, b in near]
        return pd.DataFrame(found, columns=["a", "a_print", "b", "b_print"])

    kind = prints.schema["first"].dataType.simpleString()
    found = dealt.repartition(*by).sortWithinPartitions(*by).mapInPandas(link, f"a {kind}, a_print long, b {kind}, b_print long")
    return found.select(*[F.struct(F.col(x).alias("first"), F.col(f"{x}_print").alias("fingerprint")).alias(x) for x in ("a", "b")])


def _fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, *others: str) -> DataFrame:
    """``id``, ``fingerprint`` and the other columns named, written once."""
    return cut_lineage(docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle_words).alias("fingerprint"), *others), "fingerprints")


def _grouped(prints: DataFrame, radius: int) -> DataFrame:
    """Each row with its ``root``: the smallest id, and the fingerprint that it
    stands for, in the group that the row belongs to."""
    firsts = prints.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = component_roots(fingerprint_links(firsts, radius)).select(F.col("a").alias("node"), F.col("b").alias("root"))
    nodes = firsts.select("fingerprint", F.struct("first", "fingerprint").alias("node"))
    groups = nodes.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("root"))
    return prints.join(groups, "fingerprint", "left").select(*prints.columns, F.when(F.col("id").isNotNull(), F.col("root")).alias("root"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle_words: int = 4,
                    radius: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in few bits.

    Returns one row per input row: ``id_col``, ``fingerprint`` (long) and
    ``component_id``, the smallest id that steps of at most ``radius`` bits
    reach, the row's own included. Equal fingerprints always link, those of
    empty and null texts too. A row without an id gets a fingerprint, but joins
    no group: its component is null. Repeated ids share one component only if
    their texts link. Other columns are not read.
    """
    rows = _grouped(_fingerprints(docs, id_col, text_col, shingle_words), radius)
    return rows.select(F.col("id").alias(id_col), "fingerprint", F.col("root.first").alias("component_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle_words: int = 4,
                     radius: int = 4) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the
    smallest id stays, once. Where different texts share an id, each is kept or
    dropped by its own group. Rows without an id can't be named as copies of
    others and stay. Columns are those of ``docs``."""
    first = F.struct(F.col("id").alias("first"), "fingerprint") == F.col("root")
    grouped = _grouped(_fingerprints(docs, id_col, text_col, shingle_words), radius)
    rows = cut_lineage(grouped.where("id is not null").select("id", "fingerprint", first.alias("stays")), "kept")
    ids = rows.groupBy("id").agg(F.count("*").alias("n"), F.max("stays").alias("stays"))
    named = [docs.join(ids.where("n = 1 and stays").select(F.col("id").alias(id_col)), id_col, "left_semi").select(*docs.columns)]
    repeated = ids.where("n > 1").select(F.col("id").alias(id_col))
    if not repeated.isEmpty():  # only these need their texts' fingerprints again
        again = docs.join(repeated, id_col, "left_semi").withColumn("_print", fingerprint_column(F.col(text_col), shingle_words))
        stay = rows.where("stays").select(F.col("id").alias(id_col), F.col("fingerprint").alias("_print"))
        named.append(again.join(stay, [id_col, "_print"], "left_semi").dropDuplicates([id_col, "_print"]).select(*docs.columns))
    return reduce(DataFrame.unionByName, [*named, docs.where(F.col(id_col).isNull())])


def duplication_by_source(docs: DataFrame, radii: Sequence[int] = (0, 2, 4, 6), id_col: str = "doc_id", text_col: str = "text",
                          source_col: str = "source", *, shingle_words: int = 4) -> DataFrame:
    """What each bit distance would group and drop in each source.

    One row per ``radius`` and ``source``: ``documents``; ``grouped``, those with a
    near duplicate anywhere; ``dropped``, those that :func:`keep_one_of_each` would
    remove; ``groups`` that reach into the source, and ``shared_groups``, those that
    hold other sources too; ``largest_group``, counted over all sources; and
    ``widest_bits``, how far a document of the source lies from the one that stays.
    Where that exceeds the radius, chains of small steps join different texts and
    the radius may be too large. Sources without groups have zeros. Null is a
    source of its own; rows without an id are left out.
    """
    prints = _fingerprints(docs.where(F.col(id_col).isNotNull()), id_col, text_col, shingle_words, F.col(source_col).alias("source"))

    def report(radius: int) -> DataFrame:
        bits = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("root.fingerprint")))
        stays = F.struct(F.col("id").alias("first"), "fingerprint") == F.col("root")
        # Groups are added up per source first, so that a large one is a few rows when its parts meet.
        parts = cut_lineage(_grouped(prints, radius).groupBy("root", "source").agg(
            F.count("*").alias("n"), F.max(stays.cast("int")).alias("stay"), F.max(bits).alias("bits")), "parts")
        whole = parts.groupBy("root").agg(F.sum("n").alias("size"), F.count("*").alias("sources"))
        several = F.col("size") > 1
        return parts.join(whole, "root").groupBy(F.lit(radius).alias("radius"), "source").agg(
            F.sum("n").alias("documents"), F.sum(F.when(several, F.col("n")).otherwise(0)).alias("grouped"), F.sum(F.col("n") - F.col("stay")).alias("dropped"),
            F.count_if(several).alias("groups"), F.count_if(F.col("sources") > 1).alias("shared_groups"),
            F.max(F.when(several, F.col("size")).otherwise(0)).alias("largest_group"), F.max("bits").alias("widest_bits"))

    return reduce(DataFrame.unionByName, map(report, radii))
