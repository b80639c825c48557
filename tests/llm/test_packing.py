from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm import queries
from starmart.llm.packing import (
    as_matrix,
    best_fit_decreasing,
    pack_sequences,
    write_sequences,
)
from starmart.llm.vocabularies import TextEncoder, vocabulary_path
from tests.llm.made_up import EDGE_CASE_ROWS
from tests.support import get_final_plan, rows

BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
EOS_TOKEN_ID = 50256


def extract_segments(sequences, length: int) -> list[tuple]:
    """Validate position IDs and padding, and return (doc_id, offset, token IDs) for each segment."""
    table, segments = sequences.toArrow(), []
    ids, positions = (
        as_matrix(table[name].combine_chunks(), length)
        for name in ("input_ids", "position_ids")
    )
    for row_idx, row in enumerate(
        table.select(["n_tokens", "cu_seqlens", "doc_ids", "doc_offsets"]).to_pylist()
    ):
        bounds = row["cu_seqlens"]
        assert (bounds[0], bounds[-1]) == (0, row["n_tokens"]) and (
            ids[row_idx, bounds[-1] :] == EOS_TOKEN_ID
        ).all()
        for doc_id, offset, start, end in zip(
            row["doc_ids"], row["doc_offsets"], bounds[:-1], bounds[1:], strict=True
        ):
            assert positions[row_idx, start:end].tolist() == list(range(end - start))
            segments.append((doc_id, offset, tuple(ids[row_idx, start:end].tolist())))
    return segments


@settings(deadline=None, database=None)
@given(
    st.integers(1, 70).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=60)
        )
    )
)
def test_best_fit_decreasing_matches_linear_search(case):
    capacity, sizes = case
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= capacity), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    bins = best_fit_decreasing(sizes, capacity)
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))
    assert sorted(sum(sizes[item] for item in items) for items in bins) == sorted(loads)


def test_written_sequences_decode_to_original_documents(
    spark, medium_folder, documents, tmp_path
):
    queries.packed_sequences(spark, medium_folder, str(tmp_path / "packed"))
    sequences = spark.read.parquet(str(tmp_path / "packed"))
    doc_tokens = {}
    for doc_id, offset, ids in sorted(extract_segments(sequences, 2048)):
        assert offset == len(doc_tokens.setdefault(doc_id, [])) and offset % 2048 == 0
        doc_tokens[doc_id] += ids
    decode = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json")).decode
    assert {doc_id: decode(ids[:-1]) for doc_id, ids in doc_tokens.items()} == dict(
        rows(documents["doc_id", "text"])
    )
    assert {ids[-1] for ids in doc_tokens.values()} == {EOS_TOKEN_ID}
    assert sum(map(len, doc_tokens.values())) > 0.99 * 2048 * sequences.count()
    assert sequences.select("sequence_id").distinct().count() == sequences.count()


def test_edge_case_rows_with_small_pool_size(odd_docs):
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    # A BPE ranks file defines no special tokens, so input text cannot inject an EOS token.
    tokenizer.encode_special_tokens = True
    encoded_docs = [
        (doc_id, (*tokenizer.encode(text or "").ids, EOS_TOKEN_ID))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, offset, ids[offset : offset + 100])
        for doc_id, ids in encoded_docs
        for offset in range(0, len(ids), 100)
    ]
    sequences = pack_sequences(
        odd_docs, vocabulary_path(BPE_RANKS_FILE), length=100, pool_tokens=1000
    )
    assert Counter(extract_segments(sequences, 100)) == Counter(expected)
    assert "Exchange" not in get_final_plan(sequences)


def test_encodes_very_long_whitespace_run():
    assert (
        len(
            TextEncoder(vocabulary_path(BPE_RANKS_FILE)).encode(
                pa.array([" " * 1_100_000 + "x"])
            )[0]
        )
        == 1_100_000
    )


def test_empty_input_and_invalid_sequence_length(no_docs, tmp_path):
    assert (
        rows(
            write_sequences(
                pack_sequences(no_docs, vocabulary_path(BPE_RANKS_FILE)),
                str(tmp_path / "none"),
            )
        )
        == []
    )
    with pytest.raises(ValueError):
        pack_sequences(no_docs, vocabulary_path(BPE_RANKS_FILE), length=0)
