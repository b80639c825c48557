from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, lower
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starmart.llm import queries
from starmart.llm.token_counts import count_tokens
from starmart.llm.vocabularies import (
    BYTE_LEVEL_PATTERN,
    TextEncoder,
    parse_ranks,
    vocabulary_path,
)
from tests.llm.made_up import EDGE_CASE_ROWS, make_corpus, generate_text
from tests.support import assert_same_rows, rows

BYTE_BPE_FILE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\r\t\x1c\x85\xa0 \u3000\u180e",
    *"a'é漢😀!",
    "  ",
    " a",
    "'s",
    "12",
    "<|endoftext|>",
]


def load_reference_encoder(name: str):
    path = vocabulary_path(name)
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    if name.endswith(".tiktoken"):
        with open(path, "rb") as file:
            ranks = parse_ranks(file.read())
        return tiktoken.Encoding(
            "t", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name",
    [
        BYTE_BPE_FILE,
        "word_bpe_49k.json",
        "byte_bpe_50k.tiktoken",
        "piece_bpe_32k.model",
    ],
)
def test_token_ids_match_reference_encoder(name):
    encoder = TextEncoder(vocabulary_path(name))
    reference_encode = load_reference_encoder(name)

    @settings(deadline=None, max_examples=300, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        )
    )
    def check(texts):
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
            reference_encode(text) for text in texts
        ]

    check()


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_whitespace_runs_match_reference_encoder(name):
    spaces = [character for character in map(chr, range(0x3001)) if character.isspace()]
    texts = [
        f"a{space * n}{suffix}"
        for space in spaces
        for n in (1, 2, 128, 129, 257)
        for suffix in ("", "b", "  b")
    ]
    texts.append(generate_text(0, 2000))
    encoded = TextEncoder(vocabulary_path(name)).encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(load_reference_encoder(name), texts))


def test_rejects_unsupported_vocabulary_format():
    with pytest.raises(ValueError):
        TextEncoder("vocabulary.txt")


def test_corpus_token_counts_match_reference_encoder(spark, small_folder):
    encode = load_reference_encoder(BYTE_BPE_FILE)
    texts = rows(
        spark.read.parquet(f"{small_folder}/documents.parquet").select("doc_id", "text")
    )
    expected = [
        (i, len(text.encode()), n := len(encode(text)), n > 1024, False)
        for i, text in texts
    ]
    assert_same_rows(queries.token_counts(spark, small_folder), expected)


def test_only_distinct_cache_misses_are_encoded(spark, tmp_path):
    def get_counts(texts, name=BYTE_BPE_FILE, **options):
        return sorted(
            rows(
                count_tokens(
                    make_corpus(spark, texts),
                    vocabulary_path(name),
                    str(tmp_path),
                    **options,
                )
            )
        )

    assert get_counts(["a b", "a b", "c"]) == [
        (0, 3, 2, False),
        (1, 3, 2, False),
        (2, 1, 1, False),
    ]
    cache_df = spark.read.parquet(str(tmp_path))
    assert cache_df.count() == 2

    # Append sentinel counts to verify that cache hits are not re-encoded and duplicate entries cause no join fan-out.
    cache_df.withColumn("n_tokens", lit(-7).cast("long")).write.parquet(
        str(tmp_path), "append", "tokenizer_digest"
    )
    assert get_counts(["A B", "d e f"], normalise=lower) == [
        (0, 3, -7, True),
        (1, 5, 3, False),
    ]
    assert spark.read.parquet(str(tmp_path)).count() == 5
    assert get_counts(["a b"], "piece_bpe_32k.model") == [(0, 3, 2, False)]


def test_edge_case_rows_and_empty_input(odd_docs, no_docs, tmp_path):
    encode = load_reference_encoder(BYTE_BPE_FILE)
    assert (
        rows(count_tokens(no_docs, vocabulary_path(BYTE_BPE_FILE), str(tmp_path))) == []
    )
    expected = [
        (i, len((text or "").encode()), len(encode(text or "")), False)
        for i, text, *_ in EDGE_CASE_ROWS
    ]
    assert Counter(
        rows(count_tokens(odd_docs, vocabulary_path(BYTE_BPE_FILE), str(tmp_path)))
    ) == Counter(expected)
