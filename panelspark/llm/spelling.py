"""Group words with their spelling variants by a trie over letter counts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.session import cut_lineage

# Latin letters as one byte each: A-Z in lower case, U+00C0 to U+00FF as they are, all else blank.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
# Levels of the trie: letters that share a level have one count. Frequent letters stand alone; those not listed share the last level.
LEVELS = ["e", "n", "t", "a", "i", "o", "r", "s", "h", "lu", "cdg", ""]
WORDS_AT_ONCE = 200_000  # in a task: distinct words counted, or rows of shards searched
BLOCK = 1 << 17  # searches that go down the trie together


def letter_runs(text: str | None) -> bytes:
    """A text as one byte per character, blank between its letter runs."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS)


def count_words(docs: DataFrame, text_col: str = "text", *, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n`` of all letter runs of whole texts that are long and frequent enough."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()

        def rows() -> pd.DataFrame:
            long = [(w.decode("latin-1"), n) for w, n in seen.items() if len(w) >= min_letters]
            return pd.DataFrame(long, columns=["word", "n"])

        for frame in frames:
            for text in frame["text"]:
                seen.update(letter_runs(text).split())
                if len(seen) > WORDS_AT_ONCE:
                    yield rows()
                    seen.clear()
        yield rows()

    parts = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class CountTrie:
    """Words arranged by how often the letters of each level occur in them.

    The root's children are shards; a node's children are keyed by the next
    level's count. A level is one sorted array of (node, count) keys."""

    def __init__(self, shards: np.ndarray, words: list[bytes]):
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.letters = np.frombuffer(b"".join(words), np.uint8)
        self.starts = self.lengths.cumsum() - self.lengths
        level_of = np.full(256, len(LEVELS) - 1)
        for level, letters in enumerate(LEVELS):
            level_of[[ord(x) for x in letters]] = level
        places = np.repeat(np.arange(len(words)), self.lengths) * len(LEVELS) + level_of[self.letters]
        self.counts = np.bincount(places, minlength=len(words) * len(LEVELS)).reshape(len(words), -1)
        self.width = int(self.counts.max(initial=0)) + 3
        _, node = np.unique(shards, return_inverse=True)
        self.root, self.levels = node, []
        for level in range(len(LEVELS)):
            keys, node = np.unique(node * self.width + self.counts[:, level] + 1, return_inverse=True)
            self.levels.append(keys)
        self.by_leaf = np.argsort(node, kind="stable")
        self.leaf_ends = np.bincount(node, minlength=1).cumsum()

    def near_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of words in one shard that one inserted or replaced letter tells
        apart; the second is as long as the first or longer.

        The search goes down first, in blocks of words. On its way a word may
        once take the child with one letter more and once that with one less."""
        everyone = np.arange(len(self.root))
        still = np.zeros(len(everyone), np.int8)
        open_ = [(0, everyone[at : at + BLOCK], self.root[at : at + BLOCK], still[at : at + BLOCK]) for at in range(0, len(everyone), BLOCK)]
        while open_:
            level, word, node, spent = open_.pop()
            if level == len(LEVELS):
                keep = spent != 2  # one letter less and none more: the longer word finds this pair
                yield from self._verified(word[keep], node[keep])
                continue
            steps = []
            for change, budget in ((0, 0), (1, 1), (-1, 2)):
                may = (spent & budget) == 0
                keys = node[may] * self.width + self.counts[word[may], level] + 1 + change
                at = np.minimum(np.searchsorted(self.levels[level], keys), len(self.levels[level]) - 1)
                there = self.levels[level][at] == keys
                steps.append((word[may][there], at[there], spent[may][there] | budget))
            word, node, spent = map(np.concatenate, zip(*steps))
            open_ += [(level + 1, word[at : at + BLOCK], node[at : at + BLOCK], spent[at : at + BLOCK]) for at in range(0, len(word), BLOCK)]

    def _verified(self, word: np.ndarray, leaf: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a word and a word of its leaf that differ by exactly one letter."""
        sizes = self.leaf_ends[leaf] - np.where(leaf > 0, self.leaf_ends[leaf - 1], 0)
        ends = sizes.cumsum()
        first = 0
        while first < len(word):  # a few words at a time, as leaves can hold many
            last = max(first + 1, int(np.searchsorted(ends, ends[first] - sizes[first] + 4 * BLOCK)))
            size = sizes[first:last]
            a = np.repeat(word[first:last], size)
            b = self.by_leaf[np.repeat(self.leaf_ends[leaf[first:last]] - size, size) + np.arange(size.sum()) - np.repeat(size.cumsum() - size, size)]
            keep = (a < b) | (self.lengths[a] < self.lengths[b])
            yield self._one_apart(a[keep], b[keep])
            first = last

    def _one_apart(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Those pairs whose letters agree before one place and after it."""
        short, longer = self.lengths[a], self.lengths[b] - self.lengths[a]
        same = np.zeros(len(a), np.int64)
        for from_end in (False, True):
            run, left = np.zeros(len(a), np.int64), np.arange(len(a))
            while len(left):
                step = run[left]
                x = self.starts[a[left]] + (short[left] - 1 - step if from_end else step)
                y = self.starts[b[left]] + (short[left] + longer[left] - 1 - step if from_end else step)
                left = left[self.letters[x] == self.letters[y]]
                run[left] += 1
                left = left[run[left] < short[left]]
            same += run
        near = np.where(longer == 1, same >= short, same == short - 1)
        return a[near], b[near]


def near_words(words: DataFrame, shard_words: int = 50_000) -> DataFrame:
    """Pairs ``word`` and ``near`` that differ by exactly one inserted, deleted
    or replaced letter, in both directions, with ``near_n``, the count of ``near``.

    ``words`` has distinct ``word`` and ``n``. One change leaves the first or the
    last half of the shorter word whole, so words meet in shards that share a
    half; each shard gets a :class:`CountTrie`. A shard of more than
    ``shard_words`` is cut into chunks, and each pair of chunks gets a trie.
    """
    def halves(shorter: str) -> list[str]:
        half = f"int({shorter} div 2)"
        return [f"xxhash64({shorter}, 0, left(word, {half}))", f"xxhash64({shorter}, 1, right(word, {shorter} - {half}))"]

    keys = ", ".join(halves("length(word)") + halves("(length(word) - 1)"))
    keyed = words.select("word", "n", F.explode(F.expr(f"array({keys})")).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    chunks = F.ceil(F.col("size") / shard_words).cast("int")
    own = F.pmod(F.xxhash64("word"), chunks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), chunks - 1), lambda other: F.least(other, own) * chunks + F.greatest(other, own))
    dealt = keyed.join(sizes, "key").select("key", F.explode(pairs).alias("part"), "word", "n")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for frame in frames:
            held.append(frame)
            if sum(map(len, held)) > WORDS_AT_ONCE:
                rows = pd.concat(held, ignore_index=True)
                last = rows[["key", "part"]].iloc[-1]
                open_ = (rows["key"] == last["key"]) & (rows["part"] == last["part"])
                yield from found(rows[~open_])
                held = [rows[open_]]
        if held:
            yield from found(pd.concat(held, ignore_index=True))

    def found(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if not len(rows):
            return
        word, n = rows["word"].to_numpy(), rows["n"].to_numpy()
        shard = (rows[["key", "part"]].diff() != 0).any(axis=1).cumsum().to_numpy()
        for a, b in CountTrie(shard, [w.encode("latin-1") for w in word]).near_pairs():
            yield pd.DataFrame({"word": np.concatenate((word[a], word[b])), "near": np.concatenate((word[b], word[a])), "near_n": np.concatenate((n[b], n[a]))})

    by = ["key", "part"]
    return dealt.repartition(*by).sortWithinPartitions(*by).mapInPandas(search, "word string, near string, near_n long").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``form`` from word to word ends.

    Each round doubles how far a word has looked, so rounds grow with the
    logarithm of the longest chain. Chains must not be circular."""
    roots = cut_lineage(forms.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = cut_lineage(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        roots = joined.drop("moved")
        if joined.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, text_col: str = "text", *, min_letters: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """Group the words of all whole texts with their likely right spelling.

    Words are runs of Latin letters (A-Z in lower case) of at least
    ``min_letters`` that occur ``min_count`` times or more. Two are near if they
    differ by exactly one inserted, deleted or replaced letter. The ``form`` of a
    word is the near word with the largest count, if that is at least ``times``
    the word's own; ties go to the word first in code-point order. Returns for
    each word ``form``, ``root`` (the last word when following forms), ``n``,
    ``n_near`` and ``form_n``. Null and empty texts have no words; repeated rows
    count each time; an empty table gives no rows.
    """
    words = cut_lineage(count_words(docs, text_col, min_letters=min_letters, min_count=min_count), "words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    fits = -F.col("best.rank") >= times * F.col("n")
    forms = cut_lineage(words.join(best, "word", "left").select(
        "word", F.when(fits, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(fits, -F.col("best.rank")).alias("form_n")), "forms")
    return forms.join(last_forms(forms), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
