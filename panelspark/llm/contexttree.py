"""Score text with a byte model that weights contexts of all lengths."""

from __future__ import annotations

import math
import os
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.tokenfiles import mounted_path
from panelspark.session import cut_lineage, new_work_path

END = b"\n"  # the token behind each document; no word holds it
TEXTS_AT_ONCE = 500
WORDS_AT_ONCE, SLICES_AT_ONCE = 300_000, 40  # distinct words, and slices of texts, that a task counts before it hands them on


def tokens(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text, A-Z lower-cased, and one end."""
    return [*(text or b"").lower().split(), END]


def text_grams(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """One number for each byte of each text: the byte, and above it the
    ``depth`` bytes before it, the nearest lowest. Contexts run on from word to
    word; before a text's start stand blanks. Also where each text starts."""
    blank = b" " * depth
    data = np.frombuffer(blank + blank.join(texts), np.uint8).astype(np.int64)
    grams = data[depth:].copy()
    for lag in range(1, depth + 1):
        grams |= data[depth - lag : -lag] << (8 * lag)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = lengths.cumsum() - lengths
    keep = np.arange(lengths.sum()) + np.repeat(np.arange(len(texts)) * depth, lengths)
    return grams[keep], starts


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural log of the gamma function from 1/2 on: Stirling's series at x + 7."""
    y = x + 7
    series = (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3)
    return series - np.log(reduce(np.multiply, [x + i for i in range(7)]))


class Level(NamedTuple):
    """Contexts of one length, for each binary choice: sorted keys (context, then
    choice in the last byte), how often each bit follows, and the log chance of
    what follows by longer contexts, none at the longest."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    below: np.ndarray | None

    def log_estimate(self) -> np.ndarray:
        """Krichevsky-Trofimov estimate of the bits seen."""
        return _log_gamma(self.zeros + 0.5) + _log_gamma(self.ones + 0.5) - _log_gamma(self.zeros + self.ones + 1) - math.log(math.pi)

    def log_weighted(self) -> np.ndarray:
        own = self.log_estimate()
        return own if self.below is None else np.logaddexp(own, self.below) - math.log(2)

    def shorter(self, length: int) -> Level:
        """The level of contexts of ``length`` bytes, from that of one more."""
        keys, at = np.unique(self.keys & ((1 << 8 * (length + 1)) - 1), return_inverse=True)
        return Level(keys, *[np.bincount(at, x, len(keys)) for x in (self.zeros, self.ones, self.log_weighted())])

    def mix(self, keys: np.ndarray, bits: np.ndarray, p: np.ndarray, left: np.ndarray) -> None:
        """Add what this level says of each bit to ``p``, and take its weight from ``left``."""
        if not len(self.keys):
            return
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        stop = 1.0 if self.below is None else 0.5 * np.exp(self.log_estimate() - self.log_weighted())[at]
        one = ((self.ones + 0.5) / (self.zeros + self.ones + 1))[at]
        weight = np.where(self.keys[at] == keys, left * stop, 0.0)
        p += weight * np.where(bits == 1, one, 1 - one)
        left -= weight


def _choice(grams: np.ndarray, k: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a byte's choice ``k`` after contexts of ``length`` bytes, and its bits."""
    byte = grams & 255
    return ((grams >> 8) & ((1 << 8 * length) - 1)) << 8 | 1 << k | byte >> 8 - k, byte >> 7 - k & 1


def weighted_grams(grams: DataFrame, depth: int, shared: int = 2) -> DataFrame:
    """Context-tree weighting: ``gram`` and ``log_p``, the natural log of the
    chance of its byte after its context.

    ``grams`` has ``gram`` (see :func:`text_grams`) and ``n``, how often it
    occurs in training texts, zero included. A byte is eight binary choices;
    each choice has a tree of contexts from length 0 to ``depth``. Each context
    holds a Krichevsky-Trofimov estimate, and its weight against longer contexts
    follows from how well either explains the training counts. A context that
    training lacks leaves its share at one half.

    Grams are dealt to tasks by the last ``shared`` bytes of their context, so a
    task has all longer contexts of its own. What it finds for those of
    ``shared`` bytes, whose number the alphabet limits, gives the shorter ones.
    """
    dealt = grams.repartition(F.shiftright("gram", 8).bitwiseAND((1 << 8 * shared) - 1))

    def whole(frames: Iterator[pd.DataFrame]) -> tuple[np.ndarray, np.ndarray]:
        rows = pd.concat([pd.DataFrame({"gram": [], "n": []}, dtype=np.int64), *frames])
        return rows["gram"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)

    def levels(found: np.ndarray, n: np.ndarray, k: int) -> list[Level]:
        keys, bits = _choice(found[n > 0], k, depth)
        keys, at = np.unique(keys, return_inverse=True)
        out = [Level(keys, *[np.bincount(at, n[n > 0] * (bits == b), len(keys)) for b in (0, 1)], None)]
        for length in range(depth - 1, shared - 1, -1):
            out.append(out[-1].shorter(length))
        return out

    def summed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, n = whole(frames)
        for k in range(8):
            top = levels(found, n, k)[-1]
            yield pd.DataFrame({"key": top.keys, "zeros": top.zeros, "ones": top.ones, "log_w": top.log_weighted()})

    rows = dealt.mapInPandas(summed, "key long, zeros double, ones double, log_w double").toPandas()
    keys, at = np.unique(rows["key"].to_numpy(np.int64) & ((1 << 8 * shared) - 1), return_inverse=True)
    upper = [Level(keys, *[np.bincount(at, rows[c], len(keys)) for c in ("zeros", "ones", "log_w")])]
    for length in range(shared - 2, -1, -1):
        upper.append(upper[-1].shorter(length))

    def weigh(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, n = whole(frames)
        log_p = np.zeros(len(found))
        for k in range(8):
            p, left = np.zeros(len(found)), np.ones(len(found))
            for length, level in enumerate([*reversed(upper), *reversed(levels(found, n, k))]):
                level.mix(*_choice(found, k, length), p, left)
            log_p += np.log(p + 0.5 * left)
        yield pd.DataFrame({"gram": found, "log_p": log_p})

    return dealt.mapInPandas(weigh, "gram long, log_p double")


class GramTable:
    """Sorted grams and their log chances in mapped files of the shared folder:
    the table grows with the corpus, and a task loads only the pages it uses."""

    def __init__(self, grams: DataFrame):
        self.folder = mounted_path(new_work_path(grams.sparkSession, "grams"))
        os.makedirs(self.folder)
        folder = self.folder

        def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            name = os.path.join(folder, f"{TaskContext.get().partitionId():05d}")
            own, rows, low = f"{name}-{uuid.uuid4().hex}", 0, None
            with open(own + ".gram", "wb") as keys, open(own + ".log", "wb") as values:
                for frame in frames:
                    if len(frame):
                        low = int(frame["gram"].iloc[0]) if low is None else low
                        keys.write(frame["gram"].to_numpy("<i8").tobytes())
                        values.write(frame["log_p"].to_numpy("<f8").tobytes())
                        rows += len(frame)
            for kind in (".gram", ".log"):
                os.replace(own + kind, name + kind)
            if rows:
                yield pd.DataFrame({"name": [name], "low": [low]})

        parts = grams.repartitionByRange("gram").sortWithinPartitions("gram").mapInPandas(write, "name string, low long").orderBy("low").collect()
        self.names, self.lows, self.maps = [x.name for x in parts], np.array([x.low for x in parts], np.int64), None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"maps": None}

    def log_chances(self, grams: np.ndarray) -> np.ndarray:
        if self.maps is None:
            self.maps = [(np.memmap(n + ".gram", "<i8", "r"), np.memmap(n + ".log", "<f8", "r")) for n in self.names]
        # Each gram once and in order: a file is then searched from front to back, not all over.
        found, at = np.unique(grams, return_inverse=True)
        cuts, out = np.append(np.searchsorted(found, self.lows), len(found)), np.empty(len(found))
        for (keys, values), lo, hi in zip(self.maps, cuts, cuts[1:]):
            if lo < hi:
                out[lo:hi] = values[np.searchsorted(keys, found[lo:hi])]
        return out[at]


def score_documents(docs: DataFrame, in_training: Column, id_col: str = "doc_id", text_col: str = "text", *, depth: int = 5,
                    common_share: float = 5e-6) -> DataFrame:
    """Log10 chance of each whole text under a context-tree model of its bytes.

    The model and the plain word counts are learnt from all rows where
    ``in_training`` holds. A text is its lower-case words, a blank behind each,
    and an end. Each byte is predicted from up to ``depth`` bytes before it,
    those of earlier words included.

    Returns for every id ``n_tokens``, ``n_known`` (tokens that training has),
    ``train_tokens``, ``base_score`` (log10 chance by smoothed word counts),
    ``score`` and ``bits_per_byte`` (its code length). Null and empty texts have
    the end alone. Rows of one id count as one document.

    Words that make up ``common_share`` of all training tokens or more, at most
    1 / ``common_share`` of them, are looked up in each task; others are joined.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(in_training, F.lit(False)).alias("training"), F.col(text_col).cast("binary").alias("text"))

    def parts_of(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[list[bytes]]]]:
        for whole in frames:
            for lo in range(0, len(whole), TEXTS_AT_ONCE):
                frame = whole.iloc[lo : lo + TEXTS_AT_ONCE]
                yield frame, [tokens(t) for t in frame["text"]]

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, grams = {True: Counter(), False: Counter()}, {True: [], False: []}

        def rows() -> Iterator[pd.DataFrame]:
            for training, seen in words.items():
                if seen:
                    yield pd.DataFrame({"word": list(seen), "gram": None, "n": np.fromiter(seen.values(), np.int64, len(seen)) * training})
                    found, at = np.unique(np.concatenate([g for g, _ in grams[training]]), return_inverse=True)
                    n = np.bincount(at, np.concatenate([n for _, n in grams[training]])).astype(np.int64)
                    yield pd.DataFrame({"word": None, "gram": found, "n": n * training})
                    seen.clear()
                    grams[training].clear()

        for frame, split in parts_of(frames):
            for training in (True, False):
                chosen = [own for own, t in zip(split, frame["training"]) if t == training]
                if chosen:
                    words[training].update(chain.from_iterable(chosen))
                    grams[training].append(np.unique(text_grams([b" ".join(own) for own in chosen], depth)[0], return_counts=True))
            if sum(map(len, words.values())) > WORDS_AT_ONCE or sum(map(len, grams.values())) > SLICES_AT_ONCE:
                yield from rows()
        yield from rows()

    counts = cut_lineage(texts.select("training", "text").mapInPandas(count, "word binary, gram long, n long").groupBy("word", "gram").agg(F.sum("n").alias("n")), "counts")
    words = counts.where("word is not null").select("word", "n")
    n_words, known_words = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    total = n_words + 0.5 * (known_words + 1)
    table = GramTable(weighted_grams(counts.where("gram is not null").select("gram", "n"), depth))
    common = words.where(F.col("n") >= max(common_share * n_words, 1)).toPandas()
    sent = docs.sparkSession.sparkContext.broadcast((dict(zip(common["word"].map(bytes), range(len(common)))), np.log10((common["n"].to_numpy(float) + 0.5) / total)))

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, chances = sent.value
        for frame, split in parts_of(frames):
            grams, starts = text_grams([b" ".join(own) for own in split], depth)
            scores = np.add.reduceat(table.log_chances(grams), starts) / math.log(10)
            sizes = np.diff(np.append(starts, len(grams)))
            rows, rare = [], []
            for id_, own, score, size in zip(frame["id"], split, scores, sizes):
                at = [places.get(w, -1) for w in own]
                known = np.array(at)
                known = known[known >= 0]
                rows.append((id_, None, 0, len(own), len(known), chances[known].sum(), score, size))
                rare.append(Counter([w for w, a in zip(own, at) if a < 0]))
            yield pd.DataFrame(rows, columns=["id", "word", "times", "n_tokens", "known", "base", "score", "size"])
            yield pd.DataFrame({"id": frame["id"].repeat([len(r) for r in rare]).to_numpy(), "word": list(chain.from_iterable(rare)),
                                "times": list(chain.from_iterable(r.values() for r in rare)), "n_tokens": 0, "known": 0, "base": 0.0, "score": 0.0, "size": 0})

    id_type = docs.schema[id_col].dataType.simpleString()
    parts = cut_lineage(texts.select("id", "text").mapInPandas(add_up, f"id {id_type}, word binary, times long, n_tokens long, known long, base double, score double, size long"), "scored")
    rare = parts.where("word is not null").select("id", "word", "times").join(words, "word").select(
        "id", F.lit(0).alias("n_tokens"), F.when(F.col("n") > 0, F.col("times")).otherwise(0).alias("known"),
        (F.col("times") * F.log10((F.col("n") + 0.5) / total)).alias("base"), F.lit(0.0).alias("score"), F.lit(0).alias("size"))
    summed = parts.where("word is null").drop("word", "times").unionByName(rare).groupBy("id").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "known", "base", "score", "size")])
    return summed.select(F.col("id").alias(id_col), "n_tokens", F.col("known").alias("n_known"), F.lit(n_words).cast("long").alias("train_tokens"), F.col("base").alias("base_score"),
                         "score", (-F.col("score") * math.log2(10) / F.col("size")).alias("bits_per_byte"))
