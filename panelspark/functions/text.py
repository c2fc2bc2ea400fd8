"""Text rules: substring classification and column-name slugs."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable

from panelspark.functions.columns import quote


def classify_contains(c: str, rules: Iterable[tuple[str, int, str]], default: str,
                      ignore_case: bool = True, probe: str | None = None) -> tuple[str, str]:
    """Label text by the highest-numbered rule whose pattern occurs in it.

    ``rules`` are ``(pattern, number, label)``.  Matching is an unanchored
    substring test; with ``ignore_case`` text and pattern are upper-cased and
    nothing else is normalised, so accents, decomposed Unicode and blanks
    count.  Returns SQL for ``(label, rule_number)``; no match, null or
    ``''`` gives ``default`` and a null number.

    The rules become one ``CASE`` tried from the highest number down, so the
    classification runs per row inside generated code with no join.  A rule
    hits when any of its patterns is a substring of the probe, tested as one
    alternation of literally quoted patterns per rule number.  That keeps the
    generated code small: one chained test per pattern would grow the stage's
    main method past what the JIT compiles, since whole-stage code cannot
    split a long condition into separate methods.

    ``probe`` is SQL of the text already prepared for matching (upper-cased
    when ``ignore_case``), computed once per row by the caller; otherwise the
    preparation is repeated inside every test.
    """
    if probe is None:
        probe = f"upper({c})" if ignore_case else c
    by_number: dict[int, list[str]] = {}
    labels: dict[int, str] = {}
    for pattern, num, lab in rules:
        by_number.setdefault(int(num), []).append(pattern.upper() if ignore_case else pattern)
        labels.setdefault(int(num), lab)
    if not by_number:
        return quote(default), "CAST(NULL AS INT)"
    label_br, num_br = [], []
    for num in sorted(by_number, reverse=True):
        alternation = "|".join(f"\\Q{p}\\E" for p in sorted(set(by_number[num])))
        hit = f"{probe} RLIKE {quote(alternation)}"
        label_br.append(f"WHEN {hit} THEN {quote(labels[num])}")
        num_br.append(f"WHEN {hit} THEN {num}")
    label = "(CASE " + " ".join(label_br) + f" ELSE {quote(default)} END)"
    number = "(CASE " + " ".join(num_br) + " END)"
    return label, number


def slug(label: str) -> str:
    """Name for a column that marks a label: its unaccented ASCII words in lower
    case, joined by ``_``. Accents are what compatibility decomposition splits off."""
    letters = (c for c in unicodedata.normalize("NFKD", label) if not unicodedata.category(c).startswith("M"))
    return "_".join(re.findall("[a-z0-9]+", "".join(letters).lower()))
