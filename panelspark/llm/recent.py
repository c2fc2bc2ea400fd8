"""Results that a Python worker remembers between texts."""

from __future__ import annotations

from collections.abc import Callable


class Recent(dict):
    """Results by key, worked out by ``make`` when first asked for.

    The last ``limit`` keys are remembered, and never more than twice as many:
    when that many are new, those not asked for since the last time are forgotten.
    A look-up of a known key is a plain dictionary's."""

    def __init__(self, make: Callable, limit: int):
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, key):
        out = self.older.get(key) or self.make(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = out
        return out
