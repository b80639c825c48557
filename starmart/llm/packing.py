"""Pack tokenised documents into fixed-length training sequences.

Best-fit-decreasing bin packing never splits a document that fits in one sequence, and needs almost no padding
(Ding et al., "Fewer truncations improve language modeling", 2024).
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from starmart.llm.batches import (
    to_byte_buffer,
    lengths_to_offsets,
    positions_in_segments,
    row_slices,
    valid_text,
)
from starmart.llm.shared import SharedBroadcast
from starmart.llm.vocabularies import SLICE_BYTES, TextEncoder

SEQUENCE_SCHEMA = (
    "n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>,"
    " doc_ids array<bigint>, doc_offsets array<bigint>"
)
_TOKENS_PER_BATCH = 1 << 20


class Segment(NamedTuple):
    """A contiguous slice of a document's token ids, starting at `offset`."""

    doc_id: int | None
    offset: int
    ids: np.ndarray


class _OpenBins:
    """Bins indexed by free space, with a segment tree to find the best fit in logarithmic time."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_free = [0] * (2 * self._leaves)
        self._bins = defaultdict(list)

    def put(self, bin_index: int, free_space: int) -> None:
        self._bins[free_space].append(bin_index)
        self._refresh(free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove the best-fit bin for `size` and return its index and free space, or None if no bin fits."""
        if self._most_free[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_free[2 * node] < size)
        free_space = node - self._leaves
        bin_index = self._bins[free_space].pop()
        self._refresh(free_space)
        return bin_index, free_space

    def _refresh(self, free_space: int) -> None:
        tree = self._most_free
        node = self._leaves + free_space
        tree[node] = free_space if self._bins[free_space] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Return the item indexes in each bin. Sizes must be from 1 to `capacity`; ties keep their input order."""
    bins, open_bins = [], _OpenBins(capacity)
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        bin_index, free_space = open_bins.take_tightest(sizes[item]) or (
            len(bins),
            capacity,
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(item)
        open_bins.put(bin_index, free_space - sizes[item])
    return bins


def pack_sequences(
    docs: DataFrame, vocabulary: str, length: int = 2048, pool_tokens: int = 1 << 24
) -> DataFrame:
    """Tokenise all documents and pack them into sequences of `length` tokens, one sequence per row.

    An end-of-text token is appended to each document, so a null or empty text yields only that token. Documents
    longer than `length` are split into full segments and a remainder; no tokens are dropped. Duplicate rows are
    packed once per occurrence. Each task packs its own partition, `pool_tokens` at a time, so there is no shuffle.

    - `input_ids`: token ids as 2-byte unsigned integers (4-byte for a large vocabulary), padded with end-of-text.
    - `position_ids`: positions in the same format, restarting at 0 for each segment and for the padding.
    - `cu_seqlens`: the cumulative segment lengths, from 0 to `n_tokens`.
    - `doc_ids`, `doc_offsets`: each segment's source document and its token offset in that document.
    """
    if length < 1:
        raise ValueError("A sequence must hold at least one id.")
    encoder_broadcast = SharedBroadcast(docs.sparkSession, TextEncoder(vocabulary))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_broadcast.value
        batch_size = max(1, _TOKENS_PER_BATCH // length)
        for pool in _iter_segment_pools(
            _iter_segments(batches, encoder, length), pool_tokens
        ):
            bins = best_fit_decreasing([len(segment.ids) for segment in pool], length)
            sequences = [[pool[item] for item in items] for items in bins]
            for start in range(0, len(sequences), batch_size):
                yield _to_record_batch(
                    sequences[start : start + batch_size], encoder, length
                )

    texts = docs.select(col("doc_id").cast("long"), valid_text().alias("text"))
    return texts.mapInArrow(pack_partition, SEQUENCE_SCHEMA)


def write_sequences(sequences: DataFrame, output_path: str) -> DataFrame:
    """Add a unique `sequence_id`, write the sequences to a new Parquet directory, and return the written table."""
    with_ids = sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")
    with_ids.write.option("parquet.enable.dictionary", False).parquet(
        output_path, compression="zstd"
    )
    return sequences.sparkSession.read.schema(with_ids.schema).parquet(output_path)


def as_matrix(column: pa.Array, length: int) -> np.ndarray:
    """Return a zero-copy matrix view of a batch of `input_ids` or `position_ids`, with one row per sequence."""
    data, _ = to_byte_buffer(column)
    byte_width = len(data) // (len(column) * length) if len(column) else 2
    return data.view(f"<u{byte_width}").reshape(len(column), length)


def _iter_segments(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, length: int
) -> Iterator[Segment]:
    end_token = np.array([encoder.end_id], encoder.id_type)
    for batch in batches:
        for row_slice in row_slices([batch["text"]], SLICE_BYTES):
            for doc_id, encoded in zip(
                batch["doc_id"][row_slice].to_pylist(),
                encoder.encode(batch["text"][row_slice]),
            ):
                ids = np.concatenate([encoded.values.to_numpy(), end_token])
                yield from (
                    Segment(doc_id, offset, ids[offset : offset + length])
                    for offset in range(0, len(ids), length)
                )


def _iter_segment_pools(
    segments: Iterable[Segment], pool_tokens: int
) -> Iterator[list[Segment]]:
    pool, buffered_tokens = [], 0
    for segment in segments:
        pool.append(segment)
        # Apply a minimum size to account for per-segment memory overhead.
        buffered_tokens += max(len(segment.ids), 64)
        if buffered_tokens >= pool_tokens:
            yield pool
            pool, buffered_tokens = [], 0
    yield pool


def _to_record_batch(
    sequences: list[list[Segment]], encoder: TextEncoder, length: int
) -> pa.RecordBatch:
    ids = np.full(
        (len(sequences), length), encoder.end_id, encoder.id_type.newbyteorder("<")
    )
    positions = np.empty(ids.shape, "<u2" if length <= 1 << 16 else "<u4")
    cu_seqlens = [
        lengths_to_offsets([len(segment.ids) for segment in segments])
        for segments in sequences
    ]
    for row, (segments, offsets) in enumerate(zip(sequences, cu_seqlens)):
        ids[row, : offsets[-1]] = np.concatenate([segment.ids for segment in segments])
        positions[row] = positions_in_segments(np.diff(offsets, append=length))
    int64_list_type = pa.list_(pa.int64())
    return pa.record_batch(
        {
            "n_tokens": pa.array([offsets[-1] for offsets in cu_seqlens], pa.int32()),
            "input_ids": pa.array([row.tobytes() for row in ids]),
            "position_ids": pa.array([row.tobytes() for row in positions]),
            "cu_seqlens": pa.array(
                [offsets.tolist() for offsets in cu_seqlens], pa.list_(pa.int32())
            ),
            "doc_ids": pa.array(
                [[segment.doc_id for segment in segments] for segments in sequences],
                int64_list_type,
            ),
            "doc_offsets": pa.array(
                [[segment.offset for segment in segments] for segments in sequences],
                int64_list_type,
            ),
        }
    )
