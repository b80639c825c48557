"""Helpers for processing text with numpy in size-bounded Arrow batches."""

from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from starmart.llm.corpus import text_or_empty

SPACE = ord(" ")
# Byte translation table that makes `split_words` split on ASCII whitespace only.
WHITE_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_ROW_OVERHEAD = 64


def valid_text(text: Column | str = "text") -> Column:
    """Sanitize text so Python can decode it: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(text_or_empty(text))


def map_texts(
    func: Callable[..., pa.Array],
    result_type: pa.DataType,
    *texts: Column | str,
    slice_bytes: int = 1 << 20
) -> Column:
    """Apply `func` to text columns as an Arrow UDF. It takes one array per column and returns one value per row.

    Each call receives about `slice_bytes` of text, plus at most one long row, which bounds memory usage.
    """

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = row_slices(columns, slice_bytes)
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    return arrow_udf(apply_in_slices, from_arrow_type(result_type))(
        *map(valid_text, texts)
    )


def row_slices(columns: Sequence[pa.Array], slice_bytes: int) -> list[slice]:
    """Split a batch into evenly sized slices, each with at most `slice_bytes` of text excluding its first row."""
    sizes = sum(
        pc.binary_length(column).to_numpy().astype(np.int64) + _ROW_OVERHEAD
        for column in columns
    )
    target_bytes = sizes.sum() // (sizes.sum() // slice_bytes + 1) + 1
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // target_bytes)) + 1
    return [
        slice(start, end) for start, end in pairwise([0, *split_points, len(sizes)])
    ]


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a contiguous byte buffer and their offsets into it."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a byte buffer and offsets. Inverse of `to_byte_buffer`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, given the offsets of consecutive segments."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive segments with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_segments(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Text `i` consists of `distinct[ids[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def split_words(
    texts: pa.Array, translation_table: bytes = WHITE_SPACE
) -> TokenizedTexts:
    """Map bytes through `translation_table` and split on spaces, without creating a Python object per word."""
    data, offsets = to_byte_buffer(texts)
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    in_word = data != SPACE
    follows_word = np.concatenate([[False], in_word])
    follows_word[offsets] = False
    starts = in_word & ~follows_word[:-1]

    word_data = data[in_word]
    words = from_byte_buffer(
        word_data, np.append(np.flatnonzero(starts[in_word]), len(word_data))
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(starts), offsets),
    )
