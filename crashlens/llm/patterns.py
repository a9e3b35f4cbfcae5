"""Split patterns for Python's ``re`` that class characters as a tokenizer's library does.

The libraries' tables are of different Unicode versions, also from Python's own, so
a pattern with named classes would split rare characters differently here.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable

import numpy as np

#: Every character that can be in a class: the other planes are unassigned or for private use.
EVERY_CHARACTER = "".join(map(chr, itertools.chain(range(0xD800), range(0xE000, 0x40000), range(0xE0000, 0xE1000))))


def as_ranges(characters: str) -> str:
    """Ascending ``characters`` as the inside of a bracket expression."""
    codes = np.frombuffer(characters.encode("utf-32-le"), np.uint32)
    new = np.flatnonzero(np.r_[True, np.diff(codes) != 1, True])
    return "".join(f"\\U{codes[a]:08x}-\\U{codes[b - 1]:08x}" for a, b in itertools.pairwise(new))


def spelled_out(pattern: str, members: Callable[[str], str]) -> str:
    r"""``pattern`` with its classes (``\p{...}``, ``\s``, ``\S``) replaced by their ``members``, as ranges."""
    named = r"\\p\{\w+\}|\\s"
    inside = re.sub(r"\[.*?\]", lambda m: re.sub(named, lambda c: members(c[0]), m[0]), pattern)
    return re.sub(named, lambda c: f"[{members(c[0])}]", inside.replace(r"\S", f"[^{members(r'\s')}]"))
