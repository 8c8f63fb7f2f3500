"""Splitting text by a tokenizer's pattern, and byte-pair encoding of single pieces."""

from __future__ import annotations

import re

import regex
import tiktoken

# Letters, numbers and blanks among the characters of European text; a text
# of these alone is split by the standard library, which is twice as fast.
_COMMON = {r"\p{L}": "A-Za-zªµºÀ-ÖØ-öø-ɏ", r"\p{N}": "0-9²³¹¼½¾", r"\s": "\\t-\\r \x85\xa0"}
_UNCOMMON = re.compile("[^\x00-ɏ‐-‧‰-⁞€]")


def is_common(text: str) -> bool:
    """Whether a text has only characters that change neither under
    composition nor by their neighbours when lower-cased."""
    return not _UNCOMMON.search(text)


class Splitter:
    """``findall`` of a pattern whose classes are written as \\p{L}, \\p{N} and
    \\s inside brackets; blanks are those of the Unicode White_Space property."""

    def __init__(self, pattern: str):
        common = pattern
        for name, letters in _COMMON.items():
            common = common.replace(name, letters)
        self.common = re.compile(common)
        self.any = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))

    def __call__(self, text: str) -> list[str]:
        return (self.common if is_common(text) else self.any).findall(text)


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


def piece_encoder(merges: list[list[str]], suffix: str) -> tuple[tiktoken.Encoding, list[str]]:
    """An encoder of single pieces under ordered merges, and the token that
    each of its ids stands for.

    A word end is written as a NUL after the word. It joins the byte before
    it ahead of all other merges, as the suffix belongs to a word's last byte.
    """
    letters = byte_alphabet()
    tokens = sorted(letters, key=letters.get)
    ends = [c + suffix for c in tokens] if suffix else []

    def data(token: str) -> bytes:
        ended = bool(suffix) and token.endswith(suffix)
        return bytes(letters[c] for c in (token[: -len(suffix)] if ended else token)) + b"\0" * ended

    tokens = [*tokens, *ends, *("".join(pair) for pair in merges)]
    ranks: dict[bytes, int] = {}
    for rank, token in enumerate(tokens):
        ranks.setdefault(data(token), rank)
    return tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}), tokens
