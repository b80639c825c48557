"""Tests for benchmark decontamination. The questions defined here are synthetic."""

import math
import random
import re

from starmart.llm import queries
from starmart.llm.canonical import canonicalise
from starmart.llm.decontamination import drop_contaminated, detect_contamination
from tests.llm.made_up import make_corpus, replace_random_words, generate_text
from tests.support import assert_same_rows, rows

QUESTION_TEMPLATE = "{} walks {} {} to the old mill with {} and then rests by the river. How far has {} gone after {} days?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Tom", "3", "miles", "Ida", "Tom", "12")


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_canonicalise_masks_names_numbers_and_units(spark):
    (words, template), *_ = rows(
        canonicalise(
            make_corpus(spark, ["Émile ran 1,200.5km in two Hours, OK? Straße"])
        )
    )
    assert words == [
        "ÉMILE",
        "RAN",
        "1,200.5",
        "KM",
        "IN",
        "TWO",
        "HOURS",
        "OK",
        "STRASSE",
    ]
    assert template == [
        "<name>",
        "RAN",
        "<number>",
        "<unit>",
        "IN",
        "<number>",
        "<unit>",
        "OK",
        "<name>",
    ]


def test_classifies_item_variants_as_contaminated_or_clean(spark):
    long_item = generate_text(1, 60).split()
    cases = {
        f"{generate_text(2, 10)} {BENCHMARK_ITEM} {generate_text(3, 10)}": [
            (1, 10, 34, 24, False)
        ],
        BENCHMARK_ITEM.upper().replace(" ", "!! "): [(1, 0, 24, 24, False)],
        BENCHMARK_ITEM.title(): [(1, 0, 24, 24, False)],
        QUESTION_TEMPLATE.format("Amara", "7.5", "km", "Li", "Amara", "nine"): [
            (1, 0, 24, 24, True)
        ],
        QUESTION_TEMPLATE.format("Amara", "7.5", "km", "Li", "Bela", "nine"): [],
        " ".join(long_item[20:33]): [(2, 0, 13, 13, False)],
        " ".join(long_item[20:32]): [],
        " ".join([*long_item[:9], "inserted", *long_item[9:18]]): [
            (2, 0, 19, 18, False)
        ],
        "so which moon hides behind saturn tonight": [(3, 1, 6, 5, False)],
        "which moon hides": [],
        "yes or no": [],
        "Ann Bob 1 2 3 4 5 6 7 8 9 10 11 12 13": [],
    }
    items = [
        (1, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (2, " ".join(long_item)),
        (3, "Which moon hides behind Saturn?"),
        (4, "Yes or no"),
        (5, "Cy Di 2 4 6 8 10 12 14 16 18 20 22 24 26"),
    ]
    actual = sorted(
        detect_contamination(
            make_corpus(spark, list(cases)), benchmark(spark, items)
        ).collect()
    )
    assert {
        text: [tuple(leak) for leak in row.leaks] for text, row in zip(cases, actual)
    } == cases
    assert [row.contaminated for row in actual] == [
        bool(leaks) for leaks in cases.values()
    ]


def test_overlapping_items_cause_no_false_negatives_or_positives(spark):
    rng = random.Random(0)
    source_words = re.findall(r"\w+", generate_text(4, 120))

    def sample_excerpt(min_words, max_words):
        start = rng.randrange(len(source_words) - max_words)
        return source_words[start : start + rng.randint(min_words, max_words)]

    def get_contaminating_ngrams(item):
        length = min(len(item), max(8, min(13, math.ceil(0.8 * len(item)))))
        return [
            " ".join(item[start : start + length])
            for start in range(len(item) - length + 1)
        ]

    items = [
        *(sample_excerpt(14, 30) for _ in range(25)),
        *(sample_excerpt(5, 13) for _ in range(4)),
    ]
    texts = [" ".join(sample_excerpt(6, 15)) for _ in range(400)]
    ngrams = [ngram for item in items for ngram in get_contaminating_ngrams(item)]
    expected = {
        doc_id
        for doc_id, text in enumerate(texts)
        if any(f" {ngram} " in f" {text} " for ngram in ngrams)
    }
    result = detect_contamination(
        make_corpus(spark, texts),
        benchmark(spark, list(enumerate(map(" ".join, items)))),
    )
    flagged = {row.doc_id for row in result.where("contaminated").collect()}
    assert (len(expected - flagged), len(flagged - expected)) == (0, 0) and 100 < len(
        expected
    ) < 300


def test_edited_items_with_shared_prefix_match_brute_force(spark):
    # The documents are synthetic, deliberately corrupted copies of the items.
    rng = random.Random(0)
    prefix = re.findall(r"\w+", generate_text(20, 16))
    lengths = [
        (10, 8),
        (10, 12),
        *((rng.randint(8, 16), rng.randint(2, 14)) for _ in range(18)),
    ]
    items = [
        prefix[:n_prefix] + re.findall(r"\w+", generate_text(30 + seed, n_suffix))
        for seed, (n_prefix, n_suffix) in enumerate(lengths)
    ]
    texts = [" ".join([*items[1][:10], "changed", *items[1][11:]])]
    texts += [
        re.sub(
            r"\d",
            "",
            replace_random_words(" ".join(rng.choice(items)), seed, 1 + seed % 2),
        )
        for seed in range(150)
    ]

    def count_matched_words(item, text):
        starts = (
            start
            for start in range(len(item) - 7)
            if f" {' '.join(item[start : start + 8])} " in f" {text} "
        )
        return len({start + offset for start in starts for offset in range(8)})

    expected = {
        (doc_id, item_id, n_matched)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (n_matched := count_matched_words(item, text))
        >= min(13, math.ceil(0.8 * len(item)))
    }
    docs = make_corpus(spark, texts)
    questions = benchmark(spark, list(enumerate(map(" ".join, items))))
    result = detect_contamination(docs, questions).collect()
    actual = {
        (row.doc_id, leak.item_id, leak.matched_words)
        for row in result
        for leak in row.leaks
    }
    assert (len(actual & expected), len(actual - expected)) == (len(expected), 0) and (
        0,
        1,
        21,
    ) in actual
    clean_ids = set(range(len(texts))) - {doc_id for doc_id, *_ in expected}
    assert (
        clean_ids
        and {row.doc_id for row in drop_contaminated(docs, questions).collect()}
        == clean_ids
    )


def test_distinguishes_same_template_items_by_repeated_slot_values(spark):
    items = benchmark(
        spark,
        [
            (1, BENCHMARK_ITEM),
            (2, QUESTION_TEMPLATE.format("Tom", "3", "miles", "Ida", "Ida", "12")),
        ],
    )
    texts = [
        QUESTION_TEMPLATE.format("Amara", "7.5", "km", "Li", name, "nine")
        for name in ("Amara", "Li", "Bela")
    ]
    assert_same_rows(
        detect_contamination(make_corpus(spark, texts), items)[
            "doc_id", "leaks.item_id"
        ],
        [(0, [1]), (1, [2]), (2, [])],
    )


def test_detects_slot_heavy_questions_with_substituted_values(spark):
    money_template = "{} has {} {unit}, {} has {} {unit} and {} has {} {unit}. How many {unit} do they have?"
    series_template = "what is the sum of {}"
    repetitive_item = (
        "Al has 1 cent, Bo has 2 cent, Cy has 3 cent, Di has 4 cent, Ed has 5 cent"
    )
    items = [
        (1, money_template.format("Tom", 3, "Ann", 5, "Bob", 7, unit="dollars")),
        (2, series_template.format(list(range(20)))),
        (3, repetitive_item),
    ]
    euro_variant = money_template.format(
        "Amara", 12, "Li", "nine", "Bela", 4.5, unit="euros"
    )
    cases = {
        money_template.format("Tom", 4, "Ann", 6, "Bob", 8, unit="dollars"): [
            (1, 0, 19, 19, True)
        ],
        f"{generate_text(2, 10)} {euro_variant} {generate_text(3, 10)}": [
            (1, 10, 29, 19, True)
        ],
        euro_variant.replace("euros", "pesos", 1): [],
        series_template.format(list(range(50, 70))): [(2, 0, 25, 25, True)],
        f"a table of {list(range(50, 90))}": [],
        repetitive_item: [(3, 0, 20, 20, False)],
    }
    docs = make_corpus(spark, list(cases))
    questions = benchmark(spark, items)
    actual = sorted(detect_contamination(docs, questions).collect())
    assert [[tuple(leak) for leak in row.leaks] for row in actual] == list(
        cases.values()
    )
    assert sorted(
        row.doc_id for row in drop_contaminated(docs, questions).collect()
    ) == [2, 4]


def test_benchmark_leaks_matches_substring_search(spark, medium_folder, documents):
    def normalize(text):
        return " ".join(["", *re.findall(r"[^\W_]+", text.upper()), ""])

    items = [
        (item_id, normalize(text))
        for item_id, text in rows(
            spark.read.parquet(f"{medium_folder}/benchmark.parquet")
        )
    ]
    texts = {
        doc_id: normalize(text) for doc_id, text in rows(documents["doc_id", "text"])
    }
    expected = {
        doc_id: sorted(item_id for item_id, item in items if item in text)
        for doc_id, text in texts.items()
    }
    actual = queries.benchmark_leaks(spark, medium_folder).collect()
    assert {
        row.doc_id: [leak.item_id for leak in row.leaks] for row in actual
    } == expected and any(expected.values())


def test_handles_edge_case_rows(spark, odd_docs):
    suffix = " ".join(generate_text(10, 30_000).split()[-20:])
    items = benchmark(
        spark,
        [
            (None, generate_text(6, 120)),
            (1, None),
            (2, ""),
            (3, suffix),
            (3, suffix),
            (3, generate_text(7, 90)),
        ],
    )
    flagged = rows(
        detect_contamination(odd_docs, items)
        .where("contaminated")
        .select("doc_id", "leaks.item_id")
    )
    assert sorted(flagged) == [(-10, [3]), (6, [None]), (6, [None]), (7, [3])]
    clean_rows = [
        row
        for row in rows(odd_docs)
        if row[0] not in (6, -10) and row[1] != generate_text(7, 90)
    ]
    assert_same_rows(drop_contaminated(odd_docs, items), clean_rows)


def test_handles_empty_corpus_and_empty_benchmark(spark, no_docs):
    assert (
        rows(detect_contamination(no_docs, benchmark(spark, [(1, BENCHMARK_ITEM)])))
        == []
    )
    assert rows(
        detect_contamination(make_corpus(spark, [BENCHMARK_ITEM]), benchmark(spark, []))
    ) == [(0, False, [])]
