"""Fast encoding of many texts with a public tokenizer file.

Words repeat far more often than texts, so each distinct word is encoded once
and its ids are copied to every place where it stands. That gives the ids of
the whole text for tokenizers that drop white space and never merge across it.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct words a process remembers before it starts afresh; about 100 MB.
MAX_WORDS = 2_000_000
#: Words whose ids are copied at a time, to bound temporary arrays.
COPY_WORDS = 1_000_000
#: Words of these letters alone are one unit for the tokenizer, ended by one id of a word's end.
PLAIN_WORD = "^[a-zÀ-ÖØ-öø-ÿ]+$"


class WordEncoder:
    """Encodes texts with the tokenizer in ``path`` (a ``tokenizers`` file with word ends).

    Unless ``special``, strings that spell special tokens are ordinary text.
    """

    def __init__(self, path: str, special: bool = True):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.starts = np.zeros(1, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _encode_each(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return [i for ids in found for i in ids], np.array([len(ids) for ids in found], dtype=np.int64)

    def _encode_plain(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        """Many words in one text; a word's last id tells where the next begins."""
        ids = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids
        last = np.flatnonzero(self.ends[np.array(ids, dtype=np.int64)])
        if len(last) != len(words):
            return self._encode_each(words)
        return ids, np.diff(last, prepend=-1)

    def _learn(self, words: pa.Array) -> None:
        plain = pc.match_substring_regex(words, PLAIN_WORD)
        learnt, ids, counts = [self.words], [self.ids], []
        for part, encode in ((words.filter(plain), self._encode_plain),
                             (words.filter(pc.invert(plain)), self._encode_each)):
            for at in range(0, len(part), 20_000):
                found, lengths = encode(part.slice(at, 20_000).to_pylist())
                ids.append(np.array(found, dtype=np.uint32))
                counts.append(lengths)
            learnt.append(part)
        self.words, self.ids = pa.concat_arrays(learnt), np.concatenate(ids)
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(counts))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin (one more entry than texts).

        A null text counts as empty and has no ids.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        # A sign after a letter or digit begins a new unit anyway; set apart, fewer distinct words remain.
        texts = pc.replace_substring_regex(texts, r"([A-Za-z0-9])([.,!?%$#&*])", r"\1 \2")
        lists = pc.ascii_split_whitespace(texts)
        bounds = lists.offsets.to_numpy()
        words = lists.flatten()
        # Special tokens are told by their exact case; all other text is lower-cased by the tokenizer itself.
        words = pc.if_else(pc.match_substring(words, "<|"), words, pc.ascii_lower(words)).cast(pa.string())
        words = pc.if_else(pc.equal(words, ""), None, words).dictionary_encode()
        distinct = words.dictionary
        if len(self.words) > MAX_WORDS:
            self._forget()
        slots = pc.index_in(distinct, value_set=self.words)
        unknown, known = slots.is_null().to_numpy(zero_copy_only=False), len(self.words)
        slots = slots.fill_null(0).to_numpy().copy()
        if unknown.any():
            new = distinct.filter(pa.array(unknown))
            self._learn(new)
            slots[unknown] = pc.index_in(new, value_set=self.words.slice(known)).to_numpy() + known
        places = words.indices
        empty = places.is_null().to_numpy(zero_copy_only=False)
        places = places.fill_null(0).to_numpy(zero_copy_only=False)
        if not len(distinct):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(texts) + 1, dtype=np.int64)
        first, count = self.starts[:-1][slots], np.diff(self.starts)[slots]
        counts = np.where(empty, 0, count[places])
        ends = np.concatenate([[0], np.cumsum(counts)])
        out = np.empty(ends[-1], dtype=np.uint32)
        for at in range(0, len(places), COPY_WORDS):
            to = min(at + COPY_WORDS, len(places))
            shift = first[places[at:to]] - ends[at:to]
            source = np.repeat(shift, counts[at:to]) + np.arange(ends[at], ends[to])
            out[ends[at]:ends[to]] = self.ids[source]
        return out, ends[bounds - bounds[0]]


@cache
def word_encoder(path: str, special: bool = True) -> WordEncoder:
    """The process's encoder for a tokenizer file, with the words it has met so far."""
    return WordEncoder(path, special)
