"""The words of many texts at once, as places in their joined bytes.

Words are told by single bytes. All bytes that divide words are ASCII, so no
character is ever cut.
"""

from __future__ import annotations

import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardledger.llm.batches import joined
from cardledger.llm.fingerprints import Fingerprints

#: Bytes whose words get their fingerprints at a time.
PART_BYTES = 4_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)

#: Maps the bytes of A-Z to those of a-z and all others to themselves.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def bytes_in(characters: str) -> np.ndarray:
    """For each byte whether it is one of these ASCII characters."""
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode("ascii"))] = True
    return table


#: Letters and digits; every character outside ASCII counts as a letter.
ALPHANUMERIC = bytes_in(string.ascii_letters + string.digits)
ALPHANUMERIC[128:] = True


_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    """The alphanumeric words of one text, A-Z as a-z."""
    return _WORD.findall((text or "").translate(_LOWER))


class Words:
    """Words of texts: ``data[begin[i]:end[i]]``; text ``t`` has those from ``bounds[t]`` to before ``bounds[t + 1]``.

    ``data`` has all texts one after the other, with A-Z as a-z, and ``edges``
    the texts' bounds in it. A null text is empty.
    """

    def __init__(self, texts: pa.Array, inside: np.ndarray):
        texts = pc.fill_null(texts.cast(pa.binary()), b"")
        self.data = LOWER[joined(texts, "u1")]
        self.edges = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)])
        letter = np.zeros(len(self.data) + 2, dtype=bool)
        letter[1:-1] = inside[self.data]
        first = letter[1:] & ~letter[:-1]
        # A word ends with its text, even if the next text begins with a letter.
        first[self.edges] |= letter[self.edges + 1]
        last = letter[:-1] & ~letter[1:]
        last[self.edges] |= letter[self.edges]
        self.begin, self.end = np.flatnonzero(first[:-1]), np.flatnonzero(last)
        self.bounds = np.searchsorted(self.begin, self.edges)

    def __len__(self) -> int:
        return len(self.begin)

    def prints(self) -> np.ndarray:
        """A 64-bit fingerprint of each word."""
        found = np.empty(len(self), dtype=np.uint64)
        at = 0
        while at < len(self):
            base = self.begin[at]
            to = max(at + 1, int(np.searchsorted(self.end, base + PART_BYTES, side="right")))
            part = Fingerprints(self.data[base:self.end[to - 1]])
            found[at:to] = part.of(self.begin[at:to] - base, self.end[at:to] - base)
            at = to
        return found

    def strings(self) -> pa.Array:
        """The words themselves."""
        inside = np.zeros(len(self.data) + 1, dtype=np.int8)
        inside[self.begin] += 1
        inside[self.end] -= 1
        return packed_strings(self.data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)], self.end - self.begin)


def packed_strings(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Consecutive strings of the given lengths in ``data``."""
    ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    return pa.Array.from_buffers(pa.large_string(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def chained(prints: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Fingerprints of sequences, each followed by one more word."""
    value = ((prints ^ (prints >> np.uint64(29))) * _MIX + following) * _MIX
    return value ^ (value >> np.uint64(32))
