"""Encoding texts with a BPE tokenizer file, each distinct word once.

The tokenizers this serves drop white space, never merge across it, and part
letters from punctuation.  So a text's ids are the ids of its words in a row.
Corpora repeat most words: a word goes through the tokenizers library when it
is first met and is looked up afterwards.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tessera.llm.text_batches import keep_one, python_values, ragged_take

#: Words kept at once; the less used half goes when the store is full.
KEPT_WORDS = 400_000
#: Longer words are encoded each time they occur in a new slice of text.
KEPT_WORD_CHARS = 64
#: Words of letters only are encoded so many at a time.
JOINED_WORDS = 64
WORD_END = "</w>"


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """The tokenizer of a JSON file, without truncation and padding, one per Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use all cores
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file; its known words outlive a task."""
    return keep_one(("known words", path), lambda: WordEncoder(path))


class WordEncoder:
    """Encodes arrays of texts to token ids and keeps the ids of words met before."""

    def __init__(self, path: str, kept_words: int = KEPT_WORDS):
        self.tokenizer = load_tokenizer(path)
        self.kept_words = kept_words
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self._slots: dict[str, int] = {}
        self._ids = np.empty(0, np.uint32)
        self._starts = np.empty(0, np.int64)
        self._lengths = np.empty(0, np.int64)
        self._uses = np.empty(0, np.int64)

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words in a row, and how many each has."""
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ids = [np.array(e.ids, np.uint32) for e in found]
        return np.concatenate([np.empty(0, np.uint32), *ids]), np.fromiter(map(len, ids), np.int64, len(ids))

    def _encoded_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_encoded`` for words of letters only: each has one token that ends a word, its last."""
        groups = [words[i : i + JOINED_WORDS] for i in range(0, len(words), JOINED_WORDS)]
        found = self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)
        ids, lengths = [], []
        for group, encoding in zip(groups, found):
            own = np.array(encoding.ids, np.uint32)
            ends = np.flatnonzero(self._ends_word[own]) + 1
            if len(ends) == len(group) and ends[-1] == len(own):
                ids.append(own)
                lengths.append(np.diff(ends, prepend=0))
            else:  # a letter that lower-casing parts into a letter and a mark
                own, sizes = self._encoded(group)
                ids.append(own)
                lengths.append(sizes)
        return np.concatenate([np.empty(0, np.uint32), *ids]), np.concatenate([np.empty(0, np.int64), *lengths])

    def _learn(self, words: list[str]) -> None:
        letters = [w for w in words if w.isalpha()]
        others = [w for w in words if not w.isalpha()]
        for group, encode in ((letters, self._encoded_letters), (others, self._encoded)):
            ids, lengths = encode(group)
            first = len(self._lengths)
            self._slots.update(zip(group, range(first, first + len(group))))
            self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(lengths) - lengths])
            self._lengths = np.concatenate([self._lengths, lengths])
            self._uses = np.concatenate([self._uses, np.zeros(len(group), np.int64)])
            self._ids = np.concatenate([self._ids, ids])

    def _shrink(self) -> None:
        """Keep the words used most, half the store at most, and no long ones."""
        words = [w for w in self._slots if len(w) <= KEPT_WORD_CHARS]
        slots = np.fromiter(map(self._slots.__getitem__, words), np.int64, len(words))
        order = np.argsort(-self._uses[slots], kind="stable")[: self.kept_words // 2]
        slots = slots[order]
        self._ids = ragged_take(self._ids, self._starts[slots], self._lengths[slots])
        self._lengths, self._uses = self._lengths[slots], self._uses[slots] // 2
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._slots = {words[k]: i for i, k in enumerate(order.tolist())}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and the offsets (one more than texts) that part them; null is empty."""
        texts = pc.fill_null(texts, "")
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # special tokens are found before lower-casing
            texts = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z])([.,])", r"\1 \2")
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        distinct = python_values(words.dictionary)
        if len(self._slots) + len(distinct) > self.kept_words:
            self._shrink()
        new = [w for w in distinct if w not in self._slots]
        if new:
            self._learn(new)
        slots = np.fromiter(map(self._slots.__getitem__, distinct), np.int64, len(distinct))
        self._uses[slots] += 1
        of_word = slots[words.indices.to_numpy(zero_copy_only=False)]
        lengths = self._lengths[of_word]
        ids = ragged_take(self._ids, self._starts[of_word], lengths)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        counts = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        return ids, ends[np.concatenate([[0], np.cumsum(counts)])]
