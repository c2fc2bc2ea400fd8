"""Count the tokens of whole texts with a finite-state tokenizer."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

STEPS = 256  # bytes in a chunk
SLICE = 1 << 21  # bytes whose chunks run side by side
MOST_STATES = 400_000  # compiled states that a Python worker keeps
START, UNKNOWN = 0, 1  # states at the start of a piece, and before the first piece of a chunk
LETTER, NUMBER, SPACE, BLANK, OTHER = range(5)
_SAFE = re.compile(rb"[A-Za-z](?= [A-Za-z])")  # a piece always ends here, whatever follows


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Transducer:
    """A byte-level BPE vocabulary as a deterministic transducer.

    Reading a byte of a piece moves to another state and emits how many tokens
    the piece has gained; the sum over a piece is its number of tokens. It may
    fall when parts merge.

    The tokens of a text are those of its beginning up to some place and one
    more token, and two tokens may stand side by side if they are the tokens of
    their joined bytes. So a state holds, for each place from which a token may
    still reach further: how far back it is, the last token before it, and how
    many tokens the text before it has against now. States and transitions are
    compiled when a text first needs them.
    """

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            rules = json.load(f)
        split = rules["pre_tokenizer"] or {}
        if rules["normalizer"] or split.get("type") != "ByteLevel" or not split.get("use_regex") or split["add_prefix_space"]:
            raise ValueError(f"{path} is not a byte-level vocabulary with the usual split")
        added = rules["added_tokens"]
        if any(x["single_word"] or x["lstrip"] or x["rstrip"] for x in added):
            raise ValueError(f"{path} has added tokens that take in their surroundings")
        self.added = re.compile(b"|".join(sorted((re.escape(x["content"].encode()) for x in added), key=len, reverse=True)) or b"(?!)")
        # The vocabulary writes each byte as a character: printable ones as themselves, others from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        back = {c: b for b, c in self.letters.items()}
        self.tokens = {bytes(map(back.get, word)): i for word, i in rules["model"]["vocab"].items() if all(c in back for c in word)}
        self.beginnings = {t[:n] for t in self.tokens for n in range(1, len(t) + 1)}
        self.kinds = np.full(0x110000, 255, np.uint8)
        self.kinds[0x20] = SPACE
        self._forget()

    def _forget(self) -> None:
        self.states = [(b"", ((0, None, 0),)), None]
        self.numbers = {self.states[START]: START}
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self.used, self.table = 0, np.full(1 << 16, -1, np.int64)
        for byte in range(256):
            self._store(UNKNOWN << 8 | byte, UNKNOWN, 0)

    # The table has open addressing; an entry is key (state and byte), next state and tokens in one number.

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * 0x9E3779B1 >> 8) & (len(self.table) - 1)

    def _store(self, key: int, state: int, gain: int) -> None:
        if 4 * self.used > len(self.table):
            old = self.table[self.table >= 0]
            self.table, self.used = np.full(4 * len(self.table), -1, np.int64), 0
            for entry in old.tolist():
                self._place(entry)
        self._place(key << 32 | state << 8 | gain & 255)

    def _place(self, entry: int) -> None:
        at = int(((entry >> 32) * 0x9E3779B1 >> 8) & (len(self.table) - 1))
        while self.table[at] >= 0:
            at = (at + 1) & (len(self.table) - 1)
        self.table[at] = entry
        self.used += 1

    def _side_by_side(self, a: bytes, b: bytes) -> bool:
        known = self.pairs.get((a, b))
        if known is None:
            found = self.library.model.tokenize("".join([self.letters[x] for x in a + b]))
            known = self.pairs[a, b] = [x.id for x in found] == [self.tokens[a], self.tokens[b]]
        return known

    def _compile(self, key: int) -> None:
        """Work out one transition."""
        text, places = self.states[key >> 8]
        text += bytes([key & 255])
        for back, last, count in places:
            token = text[len(text) - 1 - back :]
            if token in self.tokens and (last is None or self._side_by_side(last, token)):
                gain = count + 1
                break
        open_ = [(back + 1, last, count - gain) for back, last, count in places if text[len(text) - 1 - back :] in self.beginnings]
        state = (text[len(text) - open_[0][0] :] if open_ else b"", (*open_, (0, token, 0)))
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
        self._store(key, number, gain)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Table entries of (state, byte) keys."""
        found = self.table[self._slots(keys)]
        odd = np.flatnonzero(found >> 32 != keys)
        if len(odd):
            found[odd] = self._probe(keys[odd])
        return found

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        found, left, at = np.empty(len(keys), np.int64), np.arange(len(keys)), self._slots(keys)
        while len(left):
            entry = self.table[at]
            absent = entry < 0
            if absent.any():
                for key in np.unique(keys[left[absent]]).tolist():
                    self._compile(key)
                return self.look_up(keys)
            hit = entry >> 32 == keys[left]
            found[left[hit]] = entry[hit]
            left, at = left[~hit], (at[~hit] + 1) & (len(self.table) - 1)
        return found

    def _kinds_of(self, points: np.ndarray) -> np.ndarray:
        """Letter, number, blank or other, as the library splits them."""
        kinds = self.kinds[points]
        if (kinds == 255).any():
            pieces = self.library.pre_tokenizer.pre_tokenize_str
            for p in np.unique(points[kinds == 255]).tolist():
                kept = [kind for kind, before in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")) if len(pieces(before + chr(p))) == 1]
                self.kinds[p] = kept[0] if kept else BLANK
            kinds = self.kinds[points]
        return kinds

    def piece_starts(self, data: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Which bytes of UTF-8 texts start a piece that is tokenized alone.

        ``first`` marks the first byte of each text. Pieces are runs of letters,
        numbers or other marks with a blank before them, short English endings
        after an apostrophe, and white space but for its last character."""
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        kind, new = self._kinds_of(points), first[lead]
        before = np.concatenate(([OTHER], kind[:-1]))
        white, white_before = (kind == SPACE) | (kind == BLANK), (before == SPACE) | (before == BLANK)
        last = np.concatenate((new[1:], [True]))  # of a text
        white_next = np.concatenate((white[1:], [True])) | last
        starts = new | np.where(white, ~white_before | ~white_next, (kind != before) & (before != SPACE))
        at = np.flatnonzero(starts & (points == 0x27) & ~last)
        if len(at):
            padded = np.concatenate((points, [0, 0]))
            one, two = padded[at + 1], np.where(np.concatenate((last, [True, True]))[at + 1], 0, padded[at + 2])
            short = np.isin(one, [ord(c) for c in "stmd"])
            long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
            for ends, size in ((at[short], 2), (at[long], 3)):
                starts[ends + 1] = False
                behind = ends + size
                starts[behind[behind < len(starts)]] = True
        out = np.zeros(len(data), bool)
        out[lead[starts]] = True
        return out

    def gains(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Tokens gained at each byte.

        The bytes are cut into chunks that run side by side. What a chunk does
        to the state it is entered with is its state map. From the first start
        of a piece on, the map gives the same for every entry, so all chunks run
        from there at once. A scan over the chunks then carries each known exit
        to the right, and the bytes before the next start are run from it."""
        size = len(data)
        lanes = -(-size // STEPS)
        grid = np.zeros((2, lanes * STEPS), np.int64)
        grid[0, :size], grid[1, :size] = data, ~starts
        bytes_, goes_on = grid.reshape(2, lanes, STEPS).transpose(0, 2, 1).copy()
        out, state = np.empty((STEPS, lanes), np.int8), np.full(lanes, UNKNOWN)
        for step in range(STEPS):
            entry = self.look_up((state * goes_on[step]) << 8 | bytes_[step])
            state, out[step] = (entry >> 8) & 0xFFFFFF, entry & 255
        gained = out.T.reshape(-1)[:size].copy()
        known = np.flatnonzero(state[:-1] != UNKNOWN)
        at, state = (known + 1) * STEPS, state[known]
        while True:
            on = at < size
            on[on] = ~starts[at[on]]
            at, state = at[on], state[on]
            if len(at) < 8:
                break
            entry = self.look_up(state << 8 | data[at])
            state, gained[at] = (entry >> 8) & 0xFFFFFF, entry & 255
            at = at + 1
        for place, now in zip(at.tolist(), state.tolist()):  # few long pieces, each on its own
            seen: dict[int, int] = {}
            while place < size and not starts[place]:
                key = now << 8 | int(data[place])
                entry = seen.get(key)
                if entry is None:
                    entry = seen[key] = int(self.look_up(np.array([key]))[0])
                now, gained[place] = (entry >> 8) & 0xFFFFFF, (entry & 255 ^ 128) - 128
                place += 1
        return gained

    def count(self, data: bytes, ends: np.ndarray) -> np.ndarray:
        """Tokens of each text in a row of UTF-8 texts that end at ``ends``."""
        total, begin = np.zeros(len(ends), np.int64), 0
        borders = np.concatenate(([0], ends))
        marked = [m.span() for m in self.added.finditer(data)]
        marked = [(s, e) for s, e in marked if np.searchsorted(ends, s, "right") == np.searchsorted(ends, e - 1, "right")]
        marks = np.array(marked, np.int64).reshape(-1, 2)
        while begin < len(data):
            if len(self.states) > MOST_STATES:
                self._forget()
            end = len(data)
            if end - begin > 2 * SLICE:
                safe = _SAFE.search(data, begin + SLICE)
                after = int(borders[np.searchsorted(borders, begin + SLICE)])
                end = min(after, safe.end()) if safe else after
            part = np.frombuffer(data, np.uint8, end - begin, begin)
            texts = np.unique(borders[(borders >= begin) & (borders < end)])
            own = marks[(marks[:, 0] < end) & (marks[:, 1] > begin)] - begin
            first = np.zeros(len(part), bool)
            first[texts - begin] = first[0] = True
            first[own[:, 0]] = True
            first[own[own[:, 1] < len(part), 1]] = True
            gained = self.gains(part, self.piece_starts(part, first))
            for s, e in own.tolist():
                gained[s:e] = 0
                gained[s] = 1
            cuts = np.unique(np.concatenate(([begin], texts))) - begin
            sums = np.add.reduceat(gained, cuts, dtype=np.int64)
            np.add.at(total, np.searchsorted(ends, cuts + begin, "right"), sums)
            begin = end
        return total


@lru_cache(2)
def transducer(path: str) -> Transducer:
    return Transducer(path)


def _utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """All texts in a row, and where each ends; null counts as empty."""
    rows = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = rows.buffers()
    ends = np.frombuffer(offsets, np.int64)[rows.offset : rows.offset + len(rows) + 1]
    return (data.to_pybytes() if data else b"")[ends[0] : ends[-1]], ends[1:] - ends[0]


def count_tokens(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of each whole text, without added begin or end tokens.

    Equals what the vocabulary's own library gives: strings of special tokens
    inside a text count as one token. Null and empty texts have none. The file
    must be at ``tokenizer_path`` on all workers.
    """

    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        data, ends = _utf8(texts)
        return pa.array(transducer(tokenizer_path).count(data, ends) if len(ends) else [], pa.int64())

    return count(text)
