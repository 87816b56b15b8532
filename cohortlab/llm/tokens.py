"""Subword ids of whole texts, encoded one distinct word at a time."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: A word's stem and the marks behind it.
_PARTS = r"^(?P<stem>.*?)(?P<tail>[.,;:!?*$%&#()-]*)$"
#: What the tokenizer appends to the last id of a run of letters.
_WORD_END = "</w>"


def _pick(ids: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row r of a table of id lists is ids[ends[r]:ends[r + 1]]: the chosen rows end to end, and their lengths."""
    begins, lengths = ends[rows], ends[rows + 1] - ends[rows]
    after = np.concatenate([[0], np.cumsum(lengths)])
    return ids[np.repeat(begins - after[:-1], lengths) + np.arange(after[-1])], lengths


class WordEncoder:
    """Encodes texts with a BPE tokenizer that drops white space, folds case and marks word ends.

    Such a tokenizer never joins characters across a space or between letters and marks. So each
    distinct word needs encoding only once, and stems of letters alone can be encoded together
    and told apart by their ends.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self._tokenizer = Tokenizer.from_str(definition)
        vocabulary = self._tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        self._ends_word = np.zeros(self.vocabulary_size, dtype=bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith(_WORD_END)]] = True

    def _separately(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        lengths = np.array(list(map(len, found)), dtype=np.int64)
        return np.fromiter(chain.from_iterable(found), dtype=np.int32, count=lengths.sum()), lengths

    def _together(self, stems: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, _ = self._separately([" ".join(stems)])
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (ids, np.diff(ends, prepend=0)) if len(ends) == len(stems) else self._separately(stems)

    def split(self, texts: list[str | None]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Distinct words between single spaces or line feeds, the number of each word, and the words of each text."""
        spaced = pc.replace_substring(pc.fill_null(pa.array(texts, pa.string()), ""), "\n", " ")
        words = pc.split_pattern(spaced, " ")
        numbered = words.flatten().dictionary_encode()
        return numbered.dictionary, numbered.indices.to_numpy(), pc.list_value_length(words).to_numpy().astype(np.int64)

    def learn(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words end to end, and where those of each word begin and end."""
        parts = pc.extract_regex(words, _PARTS)
        stems, tails = (pc.fill_null(parts.field(i), "") for i in (0, 1))
        # The lower case of one letter ends in a mark, which would join the marks behind it.
        letters = pc.and_not(pc.utf8_is_alpha(stems), pc.match_substring(stems, "\u0130")).to_numpy(zero_copy_only=False)
        known = pc.ascii_lower(stems.filter(pa.array(letters))).dictionary_encode()
        ends = tails.dictionary_encode()
        pieces = [self._together(known.dictionary.to_pylist()) if len(known) else self._separately([]),
                  self._separately(ends.dictionary.to_pylist()),
                  self._separately(["", *words.filter(pa.array(~letters)).to_pylist()])]
        ids = np.concatenate([p for p, _ in pieces])
        borders = np.concatenate([[0], np.cumsum(np.concatenate([n for _, n in pieces]))])
        tail, other = len(known.dictionary), len(known.dictionary) + len(ends.dictionary)
        rows = np.full((len(words), 2), other, dtype=np.int64)  # the empty word
        rows[letters, 0] = known.indices.to_numpy()
        rows[letters, 1] = tail + ends.indices.to_numpy()[letters]
        rows[~letters, 0] = np.arange(other + 1, other + 1 + (~letters).sum())
        ids, lengths = _pick(ids, borders, rows.ravel())
        return ids, np.concatenate([[0], np.cumsum(lengths.reshape(-1, 2).sum(axis=1))])

    def ids(self, words: pa.Array, numbers: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of split texts in one array, and the number of ids of each text."""
        ids, lengths = _pick(*self.learn(words), numbers)
        after = np.concatenate([[0], np.cumsum(lengths)])
        return ids, np.diff(after[np.concatenate([[0], np.cumsum(counts)])])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts (None: empty) in one array, and the number of ids of each text."""
        return self.ids(*self.split(texts))


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The worker's encoder, kept from one task to the next."""
    return WordEncoder(definition)
