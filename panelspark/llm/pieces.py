"""Encode text with a SentencePiece BPE vocabulary, with seeded merge-dropout."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

SPACE = "▁"  # how the vocabulary writes a blank
VARIANTS = 4
NEVER = 1 << 50  # behind all merges
BLOCK = 2_000  # texts that are encoded together
SHORT = 32  # chunks of fewer characters are merged together with others of their length
# Letters and digits end a chunk where a mark, a blank or a line end follows: no piece continues there.
_CHUNK = re.compile(r" *[^\W_²]+| *(?:[^\w\s]|[_²]|[^\S \n])+[^\W_²]*| +|\n")


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceCodec:
    """Merge table of a BPE vocabulary with byte fallback.

    ``dropout`` is the share of candidate merges that are skipped. Whether one
    is skipped depends on the seed, the two parts, their place in the chunk and
    the chunk's variant. The variant changes from chunk to chunk and starts
    elsewhere in each document, so a word is cut in up to ``variants`` ways within
    a text and across texts, and a document is always encoded alike. Without dropout the ids are those
    of the vocabulary's own library, but for the character U+2581, which is
    written in bytes here so that it is not read back as a blank.
    """

    def __init__(self, model_path: str, dropout: float = 0.0, seed: int = 0, variants: int = 1):
        vocabulary = sentencepiece.SentencePieceProcessor(model_file=model_path)
        n = vocabulary.get_piece_size()
        special = {i for i in range(n) if vocabulary.is_control(i) or vocabulary.is_unknown(i)}
        self.bytes_of = [b""] * n
        self.written, self.ranks, self.byte_ids = {}, {}, [0] * 256
        for i in range(n):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                value = int(piece[3:-1], 16)
                self.bytes_of[i], self.byte_ids[value] = bytes([value]), i
            elif i not in special:
                text = piece.replace(SPACE, " ")
                if len(_CHUNK.findall(text)) > 1:
                    raise ValueError(f"piece {i} continues over a border at which texts are cut")
                self.bytes_of[i], self.written[text], self.ranks[text] = text.encode(), i.to_bytes(4, "little"), -int(vocabulary.get_score(i))
        self.skip_below, self.seed = int(dropout * (1 << 32)), seed
        self.variants, self.none = variants, n  # n: no piece
        piece_of = {text: int.from_bytes(i, "little") for text, i in self.written.items()}
        self.of_char = np.full(0x110000, n, np.int32)
        for text, i in piece_of.items():
            if len(text) == 1:
                self.of_char[ord(text)] = i
        self.rank_of = np.full(n + 1, NEVER)
        self.rank_of[list(piece_of.values())] = list(self.ranks.values())
        joined = {piece_of[text[:k]] * (n + 1) + piece_of[text[k:]]: i for text, i in piece_of.items() for k in range(1, len(text))
                  if text[:k] in piece_of and text[k:] in piece_of}
        self.pairs = np.array([*sorted(joined), NEVER])
        self.joined = np.array([*map(joined.get, self.pairs[:-1].tolist()), n], np.int32)

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The pieces that pairs of pieces merge to, or none."""
        pair = left.astype(np.int64) * (self.none + 1) + right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.joined[at], self.none)

    def _merge(self, parts: np.ndarray, variant: np.ndarray) -> np.ndarray:
        """Merge chunks of one length as ``segment`` does, each step in all of them.

        ``parts`` has a column for each chunk and a row for each character, then
        an empty one. Returns the pieces where they start and none elsewhere."""
        size, n = len(parts) - 1, parts.shape[1]
        key = (self.seed * 0x9E3779B1 + variant.astype(np.int64) * 0x85EBCA77 + 1).astype(np.uint32)
        places = np.arange(size + 1)[:, None]
        ends, before = (np.repeat(x, n, 1).ravel() for x in (np.minimum(places + 1, size), np.where(places, places - 1, size)))
        merged = np.full((size + 1, n), self.none, np.int32)
        merged[: size - 1] = self._join(parts[: size - 1], parts[1:size])
        agenda = self.rank_of[merged] * SHORT + places  # by rank, then place
        parts, merged, flat = parts.ravel(), merged.ravel(), agenda.ravel()
        while len(chunk := np.flatnonzero((first := agenda.min(0)) < NEVER)):
            rank, i = np.divmod(first[chunk], SHORT)
            at = i * n + chunk
            flat[at] = NEVER
            if self.skip_below:
                middle = ends[at]
                mixed = (rank * 0xC2B2AE3D + i * 0x27D4EB2F + middle).astype(np.uint32) + key[chunk]
                kept = (mixed ^ mixed >> 15) * np.uint32(0x2C1B3C6D) >= self.skip_below
                chunk, i, at = chunk[kept], i[kept], at[kept]
            middle = ends[at] * n + chunk
            end, left = ends[middle], before[at]
            parts[at], parts[middle], flat[middle], ends[at] = merged[at], self.none, NEVER, end
            before[end * n + chunk] = i
            for place, a, b in ((i, at, end * n + chunk), (left, left * n + chunk, at)):
                merged[a] = whole = self._join(parts[a], parts[b])
                flat[a] = self.rank_of[whole] * SHORT + place
        return parts.reshape(size + 1, n)[:size]

    def _segments(self, chunks: list[str], variant: np.ndarray) -> pa.ListArray:
        """Piece ids of each chunk under its variant."""
        sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
        starts = sizes.cumsum() - sizes
        chars = self.of_char[np.frombuffer("".join(chunks).encode("utf-32-le", "surrogatepass"), np.uint32)]
        plain = (sizes < SHORT) & (np.maximum.reduceat(chars, starts) < self.none)
        others = np.flatnonzero(~plain)
        ids = [np.frombuffer(self.segment(chunks[i], int(variant[i])), np.int32) for i in others.tolist()]
        order, lengths = [others], [np.array([len(x) for x in ids], np.int64)]
        for size in np.unique(sizes[plain]).tolist():
            order.append(rows := np.flatnonzero(plain & (sizes == size)))
            parts = np.full((size + 1, len(rows)), self.none, np.int32)
            parts[:size] = chars[starts[rows] + np.arange(size)[:, None]]
            found = self._merge(parts, variant[rows]).T
            ids.append(found[found < self.none])
            lengths.append((found < self.none).sum(1))
        place = np.concatenate(order).argsort()
        ends = np.concatenate([[0], *lengths]).cumsum()
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids))).take(pa.array(place))

    def segment(self, chunk: str, variant: int) -> bytes:
        """Piece ids of one chunk as little-endian 32-bit integers.

        The agenda holds candidate merges by rank, then place. A merge that is
        skipped leaves the agenda; its parts may still merge with others."""
        ranks, size, skip_below = self.ranks, len(chunk), self.skip_below
        key = (self.seed * 0x9E3779B1 + variant * 0x85EBCA77 + 1) & 0xFFFFFFFF
        ends, before = list(range(1, size + 1)), list(range(-1, size))  # of the part that starts at a place
        agenda = [(ranks[pair], i, i + 2, i + 1) for i in range(size - 1) if (pair := chunk[i : i + 2]) in ranks]
        heapify(agenda)
        while agenda:
            rank, i, end, middle = heappop(agenda)
            if ends[i] != middle or ends[middle] != end:
                continue  # one of its parts has merged meanwhile
            if skip_below:
                mixed = (rank * 0xC2B2AE3D + i * 0x27D4EB2F + middle + key) & 0xFFFFFFFF
                if (mixed ^ mixed >> 15) * 0x2C1B3C6D & 0xFFFFFFFF < skip_below:
                    continue
            ends[i], ends[middle] = end, 0
            if end < size:
                before[end] = i
                if (pair := chunk[i : ends[end]]) in ranks:
                    heappush(agenda, (ranks[pair], i, ends[end], end))
            if i and (pair := chunk[before[i] : end]) in ranks:
                heappush(agenda, (ranks[pair], before[i], end, i))
        at, out = 0, b""
        while at < size:
            out += self.written.get(chunk[at : ends[at]]) or self._spelled(chunk[at : ends[at]])
            at = ends[at]
        return out

    def _spelled(self, part: str) -> bytes:
        return b"".join([self.byte_ids[x].to_bytes(4, "little") for x in part.encode("utf-8", "surrogatepass")])

    def encode_all(self, texts: list[str | None], starts: list[int] | np.ndarray) -> pa.ListArray:
        """Piece ids of whole texts, whose first chunks take the variants ``starts``;
        none for null and empty texts. Each distinct chunk is worked out once for each variant."""
        found = [_CHUNK.findall(" " + t) if t else [] for t in texts]
        sizes, step = np.array([len(x) for x in found], np.int64), self.variants
        ends = np.concatenate([[0], sizes.cumsum()])
        if not ends[-1]:
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array([], pa.int32()))
        codes, distinct = pd.factorize(np.array([*chain.from_iterable(found)], object))
        codes = codes * step + (np.arange(ends[-1]) + np.repeat(np.array(starts) - ends[:-1], sizes)) % step
        asked = np.bincount(codes, minlength=len(distinct) * step) > 0
        wanted = np.flatnonzero(asked)
        ids = self._segments(distinct[wanted // step].tolist(), wanted % step).take(pa.array(asked.cumsum()[codes] - 1))
        return pa.ListArray.from_arrays(ids.offsets.take(pa.array(ends)), ids.values)

    def encode(self, text: str | None, start: int = 0) -> np.ndarray:
        """Piece ids of one text."""
        return self.encode_all([text], [start]).values.to_numpy()

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded, whatever merges were skipped."""
        of = self.bytes_of
        return b"".join([of[i] for i in ids.tolist()])[1:].decode("utf-8", "surrogatepass")


@lru_cache(2)
def _codec(model_path: str, dropout: float, seed: int, variants: int) -> PieceCodec:
    return PieceCodec(model_path, dropout, seed, variants)


def _encoded(codec: PieceCodec, texts: pa.Array, choice: pa.Array) -> pa.ListArray:
    return pa.concat_arrays([codec.encode_all(texts[lo : lo + BLOCK].to_pylist(), choice[lo : lo + BLOCK].to_numpy()) for lo in range(0, max(len(texts), 1), BLOCK)])


def _variant(key: Column, seed: int, variants: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(variants))


def encode_pieces(text: Column, key: Column, model_path: str, *, dropout: float = 0.1, seed: int = 0, variants: int = VARIANTS) -> Column:
    """Array of piece ids of a text column; null and empty texts have none.

    Another seed, say for each pass over the corpus, gives other segmentations.
    Within a pass a word has up to ``variants``, by its place and a hash of the
    document's ``key``; more variants cost more, as words are worked out for each.
    The vocabulary file must be at ``model_path`` on all workers.
    """

    @arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(texts: pa.Array, choice: pa.Array) -> pa.Array:
        return _encoded(_codec(model_path, dropout, seed, variants), texts, choice)

    return encode(text, _variant(key, seed, variants))


def decode_pieces(ids: Column, model_path: str) -> Column:
    """Texts of an array column of piece ids; null gives null."""

    @arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        codec = _codec(model_path, 0.0, 0, 1)
        return pa.array([codec.decode(np.asarray(x.values)) if x.is_valid else None for x in rows], pa.string())

    return decode(ids)


def encode_and_verify(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", *, dropout: float = 0.1,
                      seed: int = 0, variants: int = VARIANTS) -> DataFrame:
    """``id_col``, ``piece_ids`` and ``restored`` for every row: whether the ids
    decode to exactly the text. Null texts have no pieces, like empty ones."""
    kind = T.StructType([T.StructField("piece_ids", T.ArrayType(T.IntegerType())), T.StructField("restored", T.BooleanType())])

    @arrow_udf(kind)
    def both(texts: pa.Array, choice: pa.Array) -> pa.Array:
        codec = _codec(model_path, dropout, seed, variants)
        ids = _encoded(codec, texts, choice)
        same = [codec.decode(np.asarray(x.values)) == (t.as_py() or "") for x, t in zip(ids, texts)]
        return pa.StructArray.from_arrays([ids, pa.array(same, pa.bool_())], ["piece_ids", "restored"])

    return docs.select(id_col, both(text_col, _variant(F.col(id_col), seed, variants)).alias("r")).select(id_col, "r.piece_ids", "r.restored")
