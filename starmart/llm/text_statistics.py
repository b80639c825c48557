"""Exact character, line and word statistics for texts. Words are delimited by ASCII whitespace."""

import numpy as np
import pandas as pd
import pyarrow as pa

from starmart.llm.batches import to_byte_buffer, offsets_to_segment_ids, split_words

# Byte values counted by each character statistic. UTF-8 continuation bytes don't start a character, so are excluded.
_COUNTED_BYTES = {
    "word_chars": bytes(
        byte
        for byte in range(256)
        if byte not in b" \t\n\v\f\r" and not 0x80 <= byte < 0xC0
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
    "n_exclamations": b"!?",
    "n_stops": b".,;:",
}
STATISTICS = (
    "n_words",
    *_COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_distinct_words",
    "n_echoes",
    "n_repeat_words",
)


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute all `STATISTICS` for each text.

    - `n_lines`: non-blank lines; `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_echoes`: words that equal the preceding word.
    - `n_repeat_words`: words in a trigram that occurs more than once in the text.
    """
    counts = _character_counts(texts) | _line_counts(texts) | _word_counts(texts)
    return {name: counts[name].astype(np.int64) for name in STATISTICS}


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_byte_buffer(texts)
    histograms = np.bincount(
        offsets_to_segment_ids(offsets) * 256 + data, minlength=256 * len(texts)
    ).reshape(-1, 256)
    return {
        name: histograms[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _COUNTED_BYTES.items()
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    text_lines = [
        list(filter(bytes.strip, text.split(b"\n")))
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    n_lines = np.array([len(lines) for lines in text_lines])
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - [len(set(lines)) for lines in text_lines],
    }


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    text_ids = offsets_to_segment_ids(words.bounds)
    n_words = len(words.ids)
    # Equal codes identify the same unigram, bigram or trigram within the same text.
    unigrams, distinct_keys = pd.factorize(text_ids * n_words + words.ids)
    bigrams, _ = pd.factorize(unigrams[:-1] * n_words + unigrams[1:])
    trigrams, _ = pd.factorize(bigrams[:-1] * n_words + unigrams[2:])

    starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
    is_repeated = np.zeros(n_words, bool)
    is_repeated[starts] = is_repeated[starts + 1] = is_repeated[starts + 2] = True
    return {
        "n_words": np.diff(words.bounds),
        "n_distinct_words": np.bincount(
            distinct_keys // max(n_words, 1), minlength=len(texts)
        ),
        "n_echoes": np.bincount(
            text_ids[1:][unigrams[1:] == unigrams[:-1]], minlength=len(texts)
        ),
        "n_repeat_words": np.bincount(text_ids[is_repeated], minlength=len(texts)),
    }
