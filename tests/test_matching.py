"""Tests for fuzzy matching against a brute-force pairwise reference. All names and typos are synthetic."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

from starmart.functions.cells import MISSING_VALUE_MARKERS
from starmart.operators.near_matches import find_single_edit_edges
from starmart.plans.matching import queries
from tests.brute_force import components, within_one_edit
from tests.made_up import make_dataframe, raw_row
from tests.support import assert_same_rows, connect_duckdb, rows


def label(text):
    return text.strip(" ").upper()


def expected_persons(folder):
    employees = connect_duckdb(folder).sql("FROM wh_employee").fetchall()
    by_start_date = defaultdict(list)
    for employee_id, last_name, first_name, start_date in employees:
        if start_date and not {label(last_name), label(first_name)} & {"", "UNKNOWN"}:
            by_start_date[start_date].append(
                (employee_id, label(last_name), label(first_name))
            )
    edges = [
        (a[0], b[0])
        for candidates in by_start_date.values()
        for a, b in combinations(candidates, 2)
        if (a[1] == b[1] and within_one_edit(a[2], b[2]))
        or (a[2] == b[2] and within_one_edit(a[1], b[1]))
    ]
    person_ids = components([row[0] for row in employees], edges)
    cluster_sizes = Counter(person_ids.values())
    return [
        (employee_id, person_id, cluster_sizes[person_id])
        for employee_id, person_id in person_ids.items()
    ]


def expected_clusters(folder):
    raw_titles = (
        connect_duckdb(folder)
        .sql("SELECT title_description FROM payroll_raw")
        .fetchall()
    )
    counts = Counter(
        label(text)
        for (text,) in raw_titles
        if text not in (None, *MISSING_VALUE_MARKERS) and label(text)
    )
    clusters = defaultdict(list)
    for title, root in components(
        counts, [pair for pair in combinations(counts, 2) if within_one_edit(*pair)]
    ).items():
        clusters[root].append(title)
    return [
        (
            title,
            counts[title],
            min(titles, key=lambda t: (-counts[t], t)),
            len(titles),
            sum(map(counts.get, titles)),
        )
        for titles in clusters.values()
        for title in titles
    ]


def test_matches_single_edits_at_every_position_and_rejects_double_edits(spark):
    rng = random.Random(0)
    matches, non_matches = [], []
    for length in (0, 1, 2, 3, 6, 7, 127, 128, 129, 200):
        text = "".join(rng.choices("abé😀", k=length))
        matches += [(text, text[:i] + "#" + text[i:]) for i in range(length + 1)]
        matches += [(text, text[:i] + "#" + text[i + 1 :]) for i in range(length)]
        non_matches += [
            (text, text[:i] + "##" + text[i + 1 :]) for i in range(length)
        ] + [(text + "xy", text + "yx")]
    data = [
        (2 * block + side, block, text)
        for block, pair in enumerate(matches + non_matches)
        for side, text in enumerate(pair)
    ]
    edges_df = find_single_edit_edges(
        make_dataframe(spark, "id bigint, block int, text string", data),
        "id",
        "text",
        ["block"],
    )
    assert_same_rows(
        edges_df, [(2 * block + 1, 2 * block) for block in range(len(matches))]
    )


def test_links_identities_with_edge_case_names(spark, folder_of):
    rng = random.Random(1)

    def generate_name():
        letters = "".join(rng.choices("abÉ ", k=rng.randint(1, 3)))
        return (
            letters if rng.random() < 0.85 else rng.choice(["Unknown", "unknown ", " "])
        )

    start_dates = [None, date(2011, 7, 4), date(2011, 7, 5), date(1999, 1, 1)]
    folder = folder_of(
        wh_employee=[
            (n, generate_name(), generate_name(), rng.choice(start_dates))
            for n in rng.sample(range(-99, 999), 300)
        ]
    )
    assert_same_rows(
        queries.link_employee_identities(spark, folder), expected_persons(folder)
    )


def test_links_identities_on_medium_dataset(spark, medium_folder):
    identities = rows(queries.link_employee_identities(spark, medium_folder))
    assert any(cluster_size > 1 for _, _, cluster_size in identities)
    assert_same_rows(identities, expected_persons(medium_folder))


def test_title_clustering_is_transitive_and_compares_full_strings(spark, folder_of):
    long_text = "pasted note " * 2000
    titles = ["A" * size for size in range(3, 25)] + ["clerk ", "CLERK", "CLERC"]
    titles += [long_text, long_text + "x", "x" + long_text, long_text + "yz"]
    folder = folder_of(
        payroll_raw=[
            raw_row(title_description=title)
            for title in [*titles, "N/A", " N/A", "  ", None]
        ]
    )
    assert_same_rows(
        queries.cluster_title_spellings(spark, folder), expected_clusters(folder)
    )


def test_title_clustering_on_medium_dataset(spark, medium_folder):
    assert_same_rows(
        queries.cluster_title_spellings(spark, medium_folder),
        expected_clusters(medium_folder),
    )


def test_rename_detection_excludes_mergers_and_small_transfers(spark, folder_of):
    agency_histories = [("PARKS", "GARDENS")] * 9 + [
        ("PARKS", "FIRE"),
        *[("DOCKS", "FIRE")] * 4,
        *[("FIRE", "fire ")] * 4,
    ]
    agency_histories += [("TINY", "SMALL")] * 2
    raw_rows = [
        raw_row(last_name=str(person_id), fiscal_year=str(year), agency_name=agency)
        for person_id, history in enumerate(agency_histories)
        for year, agency in enumerate(history, start=2018)
    ]
    renames_df = queries.renamed_members(spark, folder_of(payroll_raw=raw_rows))
    assert rows(renames_df) == [("agency", 2019, "PARKS", "GARDENS", 9, 0.9, 1.0)]
