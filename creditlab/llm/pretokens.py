"""Splits texts into the pre-tokens within which byte-level BPE merges."""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

import regex
import tiktoken

# The published split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _spelled_out(letters: str, numbers: str, spaces: str) -> str:
    """PATTERN with its three character classes listed, for engines with other Unicode tables."""
    classes = PATTERN.replace(r"[^\s\p{L}\p{N}]", f"[^{spaces}{letters}{numbers}]")
    classes = classes.replace(r"\p{L}", f"[{letters}]").replace(r"\p{N}", f"[{numbers}]")
    return classes.replace(r"\S", f"[^{spaces}]").replace(r"\s", f"[{spaces}]")


def _latin(kind: str) -> str:
    return "".join(re.escape(chr(i)) for i in range(256) if unicodedata.category(chr(i))[0] == kind)


# Texts of the first 256 code points, most of them here, take the faster engine.
LATIN = re.compile(_spelled_out(_latin("L"), _latin("N"), r"\x09-\x0D\x20\x85\xA0"))


USUAL = regex.compile(PATTERN)


def _ranges(points: set[int]) -> str:
    spans: list[list[int]] = []
    for point in sorted(points):
        if spans and spans[-1][1] == point - 1:
            spans[-1][1] = point
        else:
            spans.append([point, point])
    return "".join(rf"\U{a:08x}-\U{b:08x}" for a, b in spans)


@lru_cache(1)
def _wide() -> tuple[regex.Pattern, regex.Pattern]:
    """Characters that only `regex` takes for letters or numbers, and the pattern without them.

    The encoding libraries' Unicode tables may be older; the classes are asked from them.
    """
    every = "".join(chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000)
    single = {bytes([i]): i for i in range(256)}

    def members(kind: str) -> set[int]:
        found = tiktoken.Encoding(kind, pat_str=kind, mergeable_ranks=single, special_tokens={})
        return set(map(ord, bytes(found.encode_ordinary(every)).decode()))

    letters, numbers, spaces = members(r"\p{L}"), members(r"\p{N}"), members(r"\s")
    ours = set(map(ord, regex.findall(r"[\p{L}\p{N}\s]", every)))
    newer = ours ^ (letters | numbers | spaces)
    return (
        regex.compile(f"[{_ranges(newer)}]" if newer else r"(?!)"),
        regex.compile(_spelled_out(*map(_ranges, (letters, numbers, spaces)))),
    )


def split(text: str) -> list[str]:
    """The pre-tokens of a text, in order; joined they give the text again."""
    try:
        text.encode("latin-1")
        return LATIN.findall(text)
    except UnicodeEncodeError:
        newer, spelled_out = _wide()
        return (spelled_out if newer.search(text) else USUAL).findall(text)
