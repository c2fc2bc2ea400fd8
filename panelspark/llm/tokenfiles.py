"""Token ids in flat binary files with document offsets, read by memory map."""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import unquote, urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelspark.llm.recent import Recent

CACHED_PARTS = 250_000  # parts of words that a Python worker remembers at least
BLOCK = 2_000  # texts that are taken apart together
# In Western letters with ASCII marks behind, but for the apostrophe, a lower-casing word tokenizer cuts between the two and nowhere else.
_SMALL = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_LETTERS, _MARKS = _SMALL + _SMALL.replace("ß", "").replace("ÿ", "").upper(), "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
_NOTHING = pa.scalar(b"", pa.large_binary())


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mounted_path(uri: str) -> str:
    """Path of a folder that is mounted on all machines. Memory maps need one,
    so stores that only Spark reads are refused."""
    parsed = urlparse(uri)
    if parsed.scheme not in ("", "file"):
        raise ValueError(f"{uri} is not a mounted folder; token files are memory-mapped")
    return unquote(parsed.path)


class WordEncoder:
    """Ids of whole texts from a tokenizer whose tokens never span white space.

    The ids of a text are those of its words in a row, where words stand between
    ASCII white space. Each distinct word of some texts is encoded once. Most words
    are letters with marks behind them, which can go straight to the
    vocabulary's merges if the tokenizer lower-cases and cuts there; all other
    words take the tokenizer's whole way."""

    def __init__(self, path: str, dtype: str):
        self.tokenizer, self.dtype = Tokenizer.from_file(path), dtype
        self.merges, self.known = self.tokenizer.model, Recent(self._part, CACHED_PARTS)
        spell = self.tokenizer.pre_tokenizer.pre_tokenize_str if self.tokenizer.pre_tokenizer else lambda x: [(x, None)]
        self.spelling = str.maketrans({x: "".join(part for part, _ in spell(x)) for x in _SMALL})
        samples = ["Été", "word,", "Wörter!?...", "NIÑO;", "the", "--", "a.", "ÿß)*"]
        self.cuts = self._plain(pa.array(samples, pa.large_string())).to_pylist() == [self._whole(x) for x in samples]

    def _whole(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, self.dtype).tobytes()

    def _part(self, part: str) -> bytes:
        return np.array([x.id for x in self.merges.tokenize(part.translate(self.spelling))], self.dtype).tobytes()

    def _plain(self, words: pa.Array) -> pa.Array:
        """Ids of words of letters with marks behind them; null for other words."""
        letters, marks = pc.utf8_rtrim(words, _MARKS), pc.utf8_ltrim(words, _LETTERS)
        plain = pc.equal(pc.add(pc.binary_length(letters), pc.binary_length(marks)), pc.binary_length(words))
        parts = pa.chunked_array([pc.if_else(plain, x, "") for x in (pc.utf8_lower(letters), marks)]).combine_chunks().dictionary_encode()
        ids = pa.array(map(self.known.__getitem__, parts.dictionary.to_pylist()), pa.large_binary()).take(parts.indices)
        return pc.if_else(plain, pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], _NOTHING), None)

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as bytes; null and empty texts have none."""
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        words = split.flatten().dictionary_encode()
        ids = self._plain(words.dictionary) if self.cuts else pa.nulls(len(words.dictionary), pa.large_binary())
        others = map(self._whole, words.dictionary.filter(ids.is_null()).to_pylist())
        ids = pc.replace_with_mask(ids, ids.is_null(), pa.array(others, pa.large_binary()))
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids.take(words.indices)), _NOTHING)


@lru_cache(2)
def _encoder(path: str, dtype: str) -> WordEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark gives each task its core
    return WordEncoder(path, dtype)


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write all documents' token ids in ascending order of ``id_col``.

    ``folder`` gets pairs of files, one for each partition that has rows:
    ``NNNNN.bin`` holds the ids of its documents in a row, each document with
    ``end_id`` behind it, as unsigned 16-bit integers if the vocabulary allows
    and 32-bit ones else; ``NNNNN.idx`` holds 64-bit numbers: where each
    document ends, in ids from the start of the file. Names ascend with the
    ids. Null and empty texts have the end id alone. Equal ids stay apart, in any order.

    A task writes under a name of its own and renames when it is done, so a
    repeated task leaves whole files. Returns the list of documents: ``id_col``,
    ``file``, ``first`` (ids before it in the file), ``n_tokens`` and ``start``
    (ids before it in all files: the file's base plus ``first``).
    """
    spark, target = docs.sparkSession, mounted_path(folder)
    size = Tokenizer.from_file(tokenizer_path).get_vocab_size()
    dtype = "<u2" if max(size - 1, end_id) < 1 << 16 else "<u4"
    os.makedirs(target)
    end = np.array([end_id], dtype).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encode, at, out = TaskContext.get().partitionId(), _encoder(tokenizer_path, dtype).encode, 0, None
        name = os.path.join(target, f"{part:05d}")
        own = f"{name}-{uuid.uuid4().hex}"
        for batch in batches:
            for lo in range(0, len(batch), BLOCK):
                rows = batch.slice(lo, BLOCK)
                out = out or (open(own + ".bin", "wb"), open(own + ".idx", "wb"))
                data = [x + end for x in encode(rows["text"]).to_pylist()]
                lengths = np.array([len(x) for x in data], np.int64) // len(end)
                out[0].write(b"".join(data))
                ends = at + lengths.cumsum()
                out[1].write(ends.astype("<i8").tobytes())
                yield pa.record_batch({"id": rows["id"], "file": np.full(len(rows), part, np.int32), "first": ends - lengths, "n_tokens": lengths})
                at = int(ends[-1])
        for file, kind in zip(out or (), (".bin", ".idx")):
            file.close()
            os.replace(own + kind, name + kind)

    listed = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id", "text")
              .mapInArrow(write, f"id {docs.schema[id_col].dataType.simpleString()}, file int, first long, n_tokens long"))
    listed.write.parquet(f"{folder}/documents")
    listed = spark.read.parquet(f"{folder}/documents")
    sizes = dict(sorted(listed.groupBy("file").agg(F.sum("n_tokens")).collect()))  # one row for each file
    bases = dict(zip(sizes, np.concatenate(([0], np.cumsum(list(sizes.values()))))[:-1].tolist()))
    base = F.create_map(*[F.lit(x) for kv in bases.items() for x in kv])[F.col("file")] if bases else F.lit(0)
    return listed.select(F.col("id").alias(id_col), "file", "first", "n_tokens", (base + F.col("first")).cast("long").alias("start"))


def open_tokens(folder: str, file: int) -> tuple[np.memmap, np.memmap]:
    """Memory maps of one file: its ids, and where each document ends."""
    name = os.path.join(mounted_path(folder), f"{file:05d}")
    ends = np.memmap(name + ".idx", "<i8", "r")
    width = os.path.getsize(name + ".bin") // int(ends[-1])
    return np.memmap(name + ".bin", f"<u{width}", "r"), ends


def read_checksums(listed: DataFrame, folder: str) -> DataFrame:
    """Read each listed document's ids back from the files and add
    ``ids_crc32``, the checksum of the ids as little-endian 32-bit integers."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, ids = None, None
        for frame in frames:
            sums = []
            for file, first, n in zip(frame["file"], frame["first"], frame["n_tokens"]):
                if file != current:
                    current, (ids, _) = file, open_tokens(folder, file)
                sums.append(zlib.crc32(ids[first : first + n].astype("<u4").tobytes()))
            yield frame.assign(ids_crc32=np.array(sums, np.int64))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in listed.schema)
    return listed.mapInPandas(read, f"{fields}, ids_crc32 long")

