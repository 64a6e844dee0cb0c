"""Exact word, symbol and repetition counts per text, used by the quality rules and the quality classifier."""

import numpy as np
import pyarrow.compute as pc

from lapsewise.llm.batches import Texts
from lapsewise.llm.words import TokenizedTexts

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(texts: Texts, words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Compute the `COUNT_COLUMNS` for each text.

    `word_chars` counts code points in words, `n_dup_lines` counts non-blank lines that duplicate an earlier line, and
    `n_repeat_words` counts words covered by any trigram that occurs more than once in the text.
    """
    repeat_starts = words.window_starts(REPEAT_WINDOW)[
        words.window_counts(REPEAT_WINDOW) > 1
    ]
    repeat_mask = np.zeros(len(words.ids))
    for offset in range(REPEAT_WINDOW):
        repeat_mask[repeat_starts + offset] = 1
    counts = (
        words.per_text(),
        words.per_text(word_lengths(words)),
        count_bytes(texts, SYMBOLS),
        list(map(_count_duplicate_lines, texts)),
        words.per_text(repeat_mask),
    )
    return {
        name: np.asarray(values, np.int64)
        for name, values in zip(COUNT_COLUMNS, counts)
    }


def word_lengths(words: TokenizedTexts) -> np.ndarray:
    """Return the length of each word in code points."""
    return pc.utf8_length(words.vocabulary).to_numpy()[words.ids]


def count_bytes(texts: Texts, target_bytes: bytes) -> np.ndarray:
    """Count the bytes in each text that appear in `target_bytes`."""
    return np.array(
        [len(text) - len(text.translate(None, target_bytes)) for text in texts]
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
