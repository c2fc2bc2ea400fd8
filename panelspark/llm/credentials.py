"""Find secrets in text: known shapes, and literals assigned to sensitive names."""

from __future__ import annotations

import re
from collections import ChainMap
from collections.abc import Iterator, MutableMapping
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

KINDS = ["assign", "access", "hex", "literal"]
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

# What source code, JSON, YAML, INI and shell files are made of. Unclosed comments
# run to their end mark or the end of the text. Runs of plain words are one token.
_TOKEN = re.compile(r"""
    (?P<prose>(?<![=:+])(?<![=:+]\x20)(?:[a-z]+[,.]?\x20)+(?=[A-Za-z]))
  | (?P<comment>/\*[\s\S]*?(?:\*/|\Z) | (?<!\S)(?:\#|//)[^\n]*)
  | (?P<string>(?P<long>\"{3}|'{3})[\s\S]*?(?:(?P=long)|\Z) | "(?:[^"\\\n]|\\.)*" | (?<!\w)'(?:[^'\\\n]|\\.)*' | `[^`\n]*`)
  | (?P<operator>[=!<>]=+ | ::+ | ://)
  | (?P<sign>:=|=>|=|:)
  | (?P<join>\+)
  | (?P<line>\n)
  | (?P<word>[^\s"'`,;(){}\[\]<>=:+\\]+)
  | (?P<other>\\. | \S)""", re.X)
_BARE = re.compile(r"""[^\s"'`,;(){}\[\]<>]+""")
LONGEST = 4_000  # characters; longer values are data or prose

# Parts of names and how surely a literal under such a name is secret.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 0.9, "apikey": 0.9, "api_key": 0.9,
             "private_key": 0.9, "access_key": 0.9, "credential": 0.8, "token": 0.8, "auth_key": 0.8}
PLACEHOLDERS = {"password", "secret", "token", "changeme", "example", "undefined", "redacted", "required", "optional", "string"}


class Span(NamedTuple):
    start: int  # code points
    end: int  # exclusive
    kind: str
    secret: int  # where the secret part begins


def _name_weight(name: str) -> float:
    name = name.lower().replace("-", "_").replace(".", "_")
    return max((w for part, w in SENSITIVE.items() if part in name), default=0.0)


def _literal_weight(value: str) -> float:
    """0 to 1: long mixed strings look like secrets; words and placeholders don't."""
    if len(value) < 6 or value.lower() in PLACEHOLDERS or value[0] in "$<%{" or len(set(value)) < 4:
        return 0.0
    kinds = sum(map(bool, (re.search("[a-z]", value), re.search("[A-Z]", value), re.search("[0-9]", value), re.search("[^A-Za-z0-9\\s]", value))))
    return min(1.0, 0.25 * kinds + min(len(value), 32) / 64) if kinds > 1 and not re.search(r"\s\S+\s", value) else 0.0


class _Reader:
    """Reads the assignments of a text, or of one comment in it, in order."""

    def __init__(self, text: str, start: int, end: int, held: MutableMapping[str, tuple[tuple[int, int], ...]]):
        self.text, self.at, self.end, self.held = text, start, end, held

    def token(self) -> re.Match | None:
        m = _TOKEN.search(self.text, self.at, self.end)
        self.at = m.end() if m else self.end
        return m

    def content(self, m: re.Match) -> tuple[int, int]:
        """Where a string's characters lie, without its quotes."""
        quotes = len(m["long"] or "'")
        return m.start() + quotes, max(m.start() + quotes, m.end() - quotes)

    def value(self) -> tuple[tuple[int, int], ...]:
        """The literals that the expression after a sign is joined from. Names stand
        for what they hold; calls, lookups and unknown names in a sum give nothing."""
        parts: list[tuple[int, int]] = []
        size, begun, joined = 0, False, True  # whether a part was read, and whether another may follow
        while size <= LONGEST:
            before = self.at
            m = self.token()
            kind = m.lastgroup if m else None
            if kind == "string":
                start, end = self.content(m)
                parts += [(start, end)] * (end > start)
                size += end - start
                begun, joined = True, False
            elif kind == "join" and begun:
                joined = True
            elif kind == "line" and begun and joined:
                continue
            elif kind in ("word", "join") and joined:
                bare = _BARE.match(self.text, m.start(), self.end)
                names = [n for n in bare[0].split("+") if n]
                self.at = bare.end()
                if all(n in self.held for n in names):
                    for held in map(self.held.get, names):
                        size += sum(e - s for s, e in held)
                        parts += held if size <= LONGEST else ()
                elif not begun and self.text[self.at : self.at + 1] not in ("(", "["):
                    return (bare.span(),)
                begun, joined = True, bare[0][-1] == "+"
            else:
                self.at = before
                return tuple(parts)
        return ()

    def assignments(self) -> Iterator[tuple[str, tuple[tuple[int, int], ...]]]:
        name, noted = None, None
        while m := self.token():
            kind = m.lastgroup
            if kind == "sign" and name:
                parts = self.value()
                self.held[name] = parts
                yield name, parts
                name = None
            elif kind == "word":
                name = m[0]
            elif kind == "string":
                s, e = self.content(m)
                name = self.text[s:e] if e - s <= 100 else None
            elif kind == "comment":
                # What is commented out may use the code's constants, but doesn't change them.
                noted = ChainMap({}, self.held) if noted is None else noted
                yield from _Reader(self.text, m.start() + (1 if m[0][0] == "#" else 2), m.end(), noted).assignments()
                name = None
            elif m[0] != "]":  # a string in brackets names an entry
                name = None


def assigned_literals(text: str, threshold: float = 0.5) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name.

    The text is read token by token, so that strings, comments and code are told
    apart: what looks like an assignment inside a string isn't one. A name that is
    assigned another name, or a sum of names and strings, takes over the literals
    which these hold at that point. So a secret is found where it is written, even
    in pieces, and even if only a later line says what it is for. Literals count if
    the name's weight times that of the joined value is over the threshold.
    """
    found = set()
    for name, parts in _Reader(text, 0, len(text), {}).assignments():
        weight = _name_weight(name)
        if weight and weight * _literal_weight("".join(text[s:e] for s, e in parts)) > threshold:
            found.update(parts)
    return sorted(found)


def find_secrets(text: str | None) -> list[Span]:
    """All spans of a whole text, by start and then kind. Null counts as empty.

    ``assign``: a sensitive word, a sign and a value of 6 or more characters;
    ``access``: cloud access keys of 20 or more; ``hex``: 24 or more lower-case
    hex digits; ``literal``: values that the assignments in the text lead to a
    sensitive name, if no span of another kind covers them.
    """
    text = text or ""
    low = text.lower()
    spans = []
    if any(x in low for x in ("passw", "secret", "token", "api")):
        spans += [Span(*m.span(), "assign", m.start(2)) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [Span(*m.span(), "access", m.start()) for m in _ACCESS.finditer(text)]
    spans += [Span(*m.span(), "hex", m.start()) for m in _HEX.finditer(text)]
    if any(x in low for x in ("pass", "pwd", "secret", "token", "key", "credential")):
        spans += [Span(s, e, "literal", s) for s, e in assigned_literals(text) if not any(x.start <= s and e <= x.end for x in spans)]
    return sorted(spans, key=lambda x: (x.start, KINDS.index(x.kind)))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans``, an array of (start, end, kind, secret), for every row."""

    @pandas_udf("array<struct<start: long, end: long, kind: string, secret: long>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[x._asdict() for x in find_secrets(t)] for t in texts], dtype=object)

    return docs.select(id_col, scan(text_col).alias("spans"))


def mask(text: str | None, label: str = "[secret]") -> str | None:
    """The text with each secret value replaced by a label; the words around it stay."""
    parts, at = [], 0
    for start, end in sorted((x.secret, x.end) for x in find_secrets(text)):
        if start >= at:
            parts += [text[at:start], label]
        at = max(at, end)
    return text if not parts else "".join([*parts, text[at:]])


def mask_secrets(docs: DataFrame, text_col: str = "text", length_col: str | None = "n_chars") -> DataFrame:
    """The documents with secret values masked and their length brought up to
    date where it changed. All rows and columns stay; null texts stay null."""

    @pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return pd.Series([mask(t) for t in texts], dtype=object)

    out = docs.withColumn("__masked", masked(text_col))
    if length_col in docs.columns:
        kept = F.col("__masked").eqNullSafe(F.col(text_col))
        out = out.withColumn(length_col, F.when(kept, F.col(length_col)).otherwise(F.length("__masked").cast(docs.schema[length_col].dataType)))
    return out.withColumn(text_col, F.col("__masked")).select(*docs.columns)
