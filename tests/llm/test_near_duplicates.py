from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import linking, queries
from starmart.llm.bag_minhash import compute_signatures
from starmart.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from starmart.llm.shingles import (
    MultisetBatch,
    mix64,
    build_shingle_multisets,
    weighted_jaccard,
)
from starmart.llm.similarity import SimilarityConfig
from tests.llm.made_up import make_corpus, replace_random_words, generate_text
from tests.support import assert_same_rows, rows


def make_bags(*weights: dict[int, int]) -> MultisetBatch:
    bag_ids, elements, counts = zip(
        *((n, *entry) for n, bag in enumerate(weights) for entry in bag.items())
    )
    return MultisetBatch(
        len(weights),
        np.array(bag_ids),
        mix64(np.array(elements, np.uint64)),
        np.array(counts),
    )


def count_shingles(text: str) -> Counter:
    words = text.lower().split()
    return Counter(
        " ".join(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def jaccard(left: Counter, right: Counter) -> float:
    overlap = sum(min(left[key], right[key]) for key in left.keys() & right.keys())
    return overlap / (left.total() + right.total() - overlap)


def brute_force_clusters(texts: dict[int, str]) -> list[tuple]:
    bags = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, bag in bags.items():
        for shingle in bag:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for left, right in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        if right not in clusters[left] and jaccard(bags[left], bags[right]) >= 0.8:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, min(members), len(members), doc_id == min(members))
        for doc_id, members in clusters.items()
    ]


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ({1: 1}, {1: 3}),
        ({1: 5, 2: 1}, {1: 7, 3: 2}),
        ({1: 1_000_000, 2: 300_000}, {1: 700_001, 2: 400_000}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
    ],
)
def test_signatures_give_unbiased_weighted_jaccard_estimate(one, other):
    agreement = np.mean(
        [
            np.equal(*compute_signatures(make_bags(one, other), 160, seed))
            for seed in range(60)
        ]
    )
    assert agreement == pytest.approx(jaccard(Counter(one), Counter(other)), abs=0.017)


def test_signatures_are_independent_of_batching():
    bags = [{1: 1}, {1: 6, 2: 3}, dict.fromkeys(range(40_000), 1)]
    assert (
        compute_signatures(make_bags(*bags), 160)
        == np.vstack([compute_signatures(make_bags(bag), 160) for bag in bags])
    ).all()


def test_weighted_jaccard_counts_repeated_shingles():
    texts = [
        "",
        "a",
        "A b",
        "a b c d e",
        "a b c d e " * 3,
        "a b c d e " * 9,
        generate_text(1, 80),
        replace_random_words(generate_text(1, 80), 1, 2),
    ]
    sides = list(zip(*combinations(texts * 2, 2)))
    actual = weighted_jaccard(
        *(build_shingle_multisets(pa.array(side), 5) for side in sides)
    )
    assert actual.tolist() == [
        jaccard(count_shingles(left), count_shingles(right))
        for left, right in zip(*sides)
    ]


def test_corpus_clusters_match_brute_force(spark, medium_folder, documents):
    expected = brute_force_clusters(dict(rows(documents["doc_id", "text"])))
    assert_same_rows(queries.near_duplicate_classes(spark, medium_folder), expected)


def test_clustering_of_variants_chains_and_shared_passages(spark, monkeypatch):
    # Start with a single pivot so that unresolved buckets require multiple passes.
    monkeypatch.setattr(linking, "FIRST_PIVOTS", 1)
    variants = [
        generate_text(1, 150),
        *(
            replace_random_words(generate_text(1, 150), seed, 1 + seed % 6)
            for seed in range(60)
        ),
    ]
    variants_without_original = [
        replace_random_words(generate_text(2, 100), seed, 1 + (seed % 8 > 0))
        for seed in range(60)
    ]
    chain = [
        " ".join(generate_text(3, 400).split()[start : start + 100])
        for start in range(0, 300, 10)
    ]
    shared_prefix = [
        f"{generate_text(4, 100)} {generate_text(100 + seed, 11 + seed)}"
        for seed in range(30)
    ]
    at_threshold = [
        " ".join(generate_text(5, 60).split()[:length]) for length in (35, 44, 54)
    ]
    same_shingle_set = ["a b c d e " * 10, "a b c d e " * 30]
    texts = [
        *variants,
        *variants_without_original,
        *chain,
        *shared_prefix,
        *at_threshold,
        *same_shingle_set,
        variants[0].upper(),
        *[chain[4]] * 90,
    ]
    assert_same_rows(
        find_near_duplicates(make_corpus(spark, texts)),
        brute_force_clusters(dict(enumerate(texts))),
    )


@pytest.fixture
def verified(monkeypatch):
    """Record the number of candidate pairs compared in each pass."""
    counts, verify = [], linking._verify

    def verify_and_count(*args):
        pairs_df = verify(*args)
        counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(linking, "_verify", verify_and_count)
    return counts


def test_variants_without_original_avoid_all_pairs_comparison(spark, verified):
    texts = [
        replace_random_words(generate_text(1, 150), seed, 1 + seed % 4)
        for seed in range(600)
    ]
    assert_same_rows(
        find_near_duplicates(make_corpus(spark, texts)),
        brute_force_clusters(dict(enumerate(texts))),
    )
    assert sum(verified) < 5 * len(texts)


def test_deduplication_links_outliers_without_comparing_entire_cluster(spark, verified):
    words = generate_text(1, 150).split()
    variants = [" ".join([*words, f"note{number}"]) for number in range(200)]
    outliers = [
        " ".join([*words[:-10], generate_text(seed, 30)]) for seed in range(10, 40)
    ]
    texts = [
        *variants,
        *(" ".join([*words[:-10], f"end{number}"]) for number in range(100)),
        *outliers,
    ]
    expected = [
        (doc_id,)
        for doc_id, _, _, keep in brute_force_clusters(dict(enumerate(texts)))
        if keep
    ]
    assert_same_rows(
        drop_near_duplicates(make_corpus(spark, texts)).select("doc_id"), expected
    )
    assert sum(verified) < 2 * len(texts)


def test_edge_case_rows(odd_docs):
    singletons = [(doc_id, doc_id, 1, True) for doc_id in (4, 5, 7, 7, None, -10, 11)]
    blank_cluster = [(1, 1, 3, True), (2, 1, 3, False), (3, 1, 3, False)]
    assert_same_rows(
        find_near_duplicates(odd_docs),
        [*singletons, *blank_cluster, (6, 6, 2, True), (6, 6, 2, False)],
    )
    assert_same_rows(
        drop_near_duplicates(odd_docs),
        {row for row in rows(odd_docs) if row[0] not in (2, 3)},
    )


def test_empty_input_and_invalid_threshold(no_docs):
    assert rows(find_near_duplicates(no_docs)) == []
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)
