"""Detect licenses mentioned or quoted in documents."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    col,
    least,
    lit,
    sort_array,
    zeroifnull,
)

from starmart.llm.batches import map_texts
from starmart.llm.corpus import packed, unpack_rows
from starmart.llm.license_templates import TEMPLATES, LicenseTemplate
from starmart.llm.markup import TemplateAutomaton, tokenize_license_text

# Number of exactly matched words from one template needed to identify a license conclusively.
MIN_CONCLUSIVE_WORDS = 20

_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "exact_words": pa.int64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "license_matches": pa.list_(_MATCH_TYPE)}
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Annotate each document with exact matches of each template's mandatory wording. No shuffle is required.

    - `n_words`: the number of words returned by `tokenize_license_text`.
    - `license_matches`: `label`, `kind`, `start` and `end` (zero-based word offsets), and `exact_words` per match.
      Matches of different templates may overlap; all are listed, in template order.
    - `licenses`: the sorted distinct labels.
    - `license_score`: the best match's `exact_words` divided by `MIN_CONCLUSIVE_WORDS`, capped at 1.

    A null or empty text has no words, no matches and a score of 0.
    """
    compiled = [
        (template.label, template.kind, TemplateAutomaton(template.markup))
        for template in templates
    ]
    mandatory_words = set().union(
        *(automaton.mandatory for _, _, automaton in compiled)
    )

    def scan_text(text: bytes) -> tuple[int, list[tuple]]:
        words = tokenize_license_text(text)
        present_words = mandatory_words.intersection(words)
        return len(words), [
            (label, kind, *match)
            for label, kind, automaton in compiled
            if automaton.mandatory <= present_words
            for match in automaton.matches(words)
        ]

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scan_text(text) for text in texts.cast(pa.large_binary()).to_pylist()],
            _SCAN_RESULT_TYPE,
        )

    scanned = packed(
        docs, map_texts(scan_batch, _SCAN_RESULT_TYPE, "text").alias("scan")
    ).select("row", "scan.*")
    matches = col("license_matches")
    max_exact_words = zeroifnull(array_max(matches["exact_words"]))
    summary = {
        "licenses": extract_license_labels(matches),
        "license_score": least(max_exact_words / MIN_CONCLUSIVE_WORDS, lit(1.0)),
    }
    return unpack_rows(scanned.withColumns(summary), *_SCAN_RESULT_TYPE.names, *summary)


def extract_license_labels(matches: Column) -> Column:
    """Return the sorted distinct labels from an array of matches."""
    return sort_array(array_distinct(matches["label"]))
