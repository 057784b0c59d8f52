"""Byte-pair tokens of texts, and of many texts by their distinct segments.

Neither byte-level BPE nor BPE with word-start marks makes a token that goes on after a visible
character with a space. A text can therefore be cut before every single space between visible
characters, and most of the segments repeat. Each distinct one is tokenised once per block of texts,
which gives the same tokens as the whole text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np

#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs that could be one piece for merging, too long for an encoder whose time grows with their square.
LONG = re.compile(r"\S{1000}|\s{1000}")

CUT = re.compile(r"(?<=\S)(?= \S)")
#: Characters of a text that are cut at once, so that a very long text never becomes one list.
PART = 1 << 20


def segments(text: str) -> Iterator[list[str]]:
    """The segments of a text in order, in lists for about ``PART`` characters each."""
    begin = 0
    while begin < len(text):
        cut = CUT.search(text, begin + PART) if len(text) - begin > PART else None
        end = cut.start() if cut else len(text)
        yield CUT.split(text[begin:end])
        begin = end


def byte_level_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """A byte-level BPE from its JSON file, with the ids that the library ``tokenizers`` gives.

    ``tiktoken`` is several times faster and encodes all texts without very long runs, if tokens are
    numbered in the order in which they merge. With ``special``, added tokens are found in texts;
    otherwise they are plain text.
    """

    def __init__(self, file: bytes, special: bool = True) -> None:
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        found = json.loads(file)
        added = {t["content"]: t["id"] for t in found["added_tokens"]}
        known = byte_level_characters()
        vocabulary = {token: i for token, i in found["model"]["vocab"].items() if token not in added}
        self.special, self.whole = special, Tokenizer.from_str(file.decode())
        self.whole.encode_special_tokens = not special
        #: The bytes of each token.
        self.tokens = {i: bytes(map(known.__getitem__, token)) for token, i in vocabulary.items()} | {i: t.encode() for t, i in added.items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in found["model"]["merges"]]
        ordered = all(vocabulary["".join(m)] == 256 + i for i, m in enumerate(merges))
        self.fast = Encoding("byte pairs", pat_str=SPLIT, mergeable_ranks={self.tokens[i]: i for i in vocabulary.values()}, special_tokens=added) if ordered else None

    def encode(self, text: str) -> list[int]:
        if self.fast is None or LONG.search(text):
            return self.whole.encode(text, add_special_tokens=False).ids
        return self.fast.encode(text, allowed_special="all", disallowed_special=()) if self.special else self.fast.encode_ordinary(text)


class Numbered:
    """Distinct segments of a block of texts, numbered as they come up."""

    def __init__(self) -> None:
        self.numbers: dict[str, int] = {}

    def add(self, text: str) -> np.ndarray:
        """The numbers of a text's segments."""
        numbers = self.numbers
        found = [np.fromiter((numbers.setdefault(s, len(numbers)) for s in part), np.int32, len(part)) for part in segments(text)]
        return np.concatenate([np.zeros(0, np.int32), *found])


def gathered(values: np.ndarray, first: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The lists ``values[first[i]:first[i + 1]]`` of all ``chosen`` i, one after the other."""
    sizes = first[chosen + 1] - first[chosen]
    total = int(sizes.sum())
    skipped = np.repeat(first[chosen] - np.cumsum(sizes) + sizes, sizes)
    return values[skipped + np.arange(total)]
