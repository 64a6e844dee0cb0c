"""Tokenize batches of texts into flat arrays, so that tasks can use vectorised operations on words."""

from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lapsewise.llm.batches import Texts

# Byte translation tables that lower-case A-Z and replace non-word ASCII characters with spaces.
ALPHANUMERIC_TRANSLATION = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()
ALPHABETIC_TRANSLATION = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
).lower()


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in text order. Word `i` is `vocabulary[ids[i]]` and belongs to text `rows[i]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray
    n_texts: int

    @classmethod
    def split(cls, texts: Texts, translation: bytes | None = None) -> Self:
        """Apply the byte translation table, then split on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(
            pa.array([text.translate(translation) for text in texts], pa.string())
        )
        encoded = tokens.flatten().dictionary_encode()
        rows = tokens.value_parent_indices().to_numpy()
        words = cls(
            encoded.dictionary,
            encoded.indices.to_numpy().astype(np.int64),
            rows,
            len(texts),
        )
        return words._only(pc.not_equal(words.vocabulary, ""))

    @classmethod
    def of_letters(cls, texts: Texts) -> Self:
        """Tokenize into lower-cased words of any script, dropping digits, punctuation and symbols."""
        words = cls.split(texts, ALPHABETIC_TRANSLATION)
        letters = pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), r"[^\pL\pM]+", ""
        )
        encoded = letters.dictionary_encode()
        words = words._replace(
            vocabulary=encoded.dictionary,
            ids=encoded.indices.to_numpy().astype(np.int64)[words.ids],
        )
        return words._only(pc.match_substring_regex(words.vocabulary, r"\pL"))

    def _only(self, vocabulary_mask: pa.BooleanArray) -> Self:
        word_mask = vocabulary_mask.to_numpy(zero_copy_only=False)[self.ids]
        return self._replace(ids=self.ids[word_mask], rows=self.rows[word_mask])

    def per_text(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Return each text's word count, or the sum of its words' `weights` if given."""
        return np.bincount(self.rows, weights, self.n_texts)

    def positions(self) -> np.ndarray:
        """Return each word's zero-based position in its text."""
        counts = self.per_text()
        return np.arange(len(self.ids)) - np.repeat(np.cumsum(counts) - counts, counts)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of `length` words that lies within a single text."""
        end_rows = self.rows[length - 1 :]
        return np.flatnonzero(self.rows[: len(end_rows)] == end_rows)

    def window_counts(self, length: int) -> np.ndarray:
        """Return how often each n-gram from `window_starts` occurs in its own text."""
        starts = self.window_starts(length)
        codes = self.rows[starts]
        for offset in range(length):
            codes = pd.factorize(
                codes * len(self.vocabulary) + self.ids[starts + offset]
            )[0]
        return np.bincount(codes)[codes]


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is deterministic across tasks."""
    encoded = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
    ).view(np.int64)
