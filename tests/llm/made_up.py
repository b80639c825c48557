"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names of the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "salt",
    "node",
    "fingerprint",
    "hash",
    "draw",
    "before",
    "words",
    "counts",
    "odd.name",
)
_SYLLABLES = [consonant + vowel for consonant in "bdfklmnprstvz" for vowel in "aeiou"]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random pseudo-words with punctuation and line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 16 + [", ", ". ", ".\n"]) for word in words
    ).rstrip()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(["the", "of", f"w{rng.getrandbits(30)}"])
    return " ".join(words)


def make_corpus(spark: SparkSession, rows: list) -> DataFrame:
    """Build a documents DataFrame from texts (with ids from 0) or from `(doc_id, text, lang, source)` tuples."""
    tuples = (
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    )
    records = [
        dict(zip(SCHEMA.names, row)) | {"n_chars": row[1] and len(row[1]) or None}
        for row in tuples
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n\x0b\x0c\r ", "en", None),
    (4, "one", None, "a"),
    (5, "Größe\xa0ÉTÉ 漢字 😀 \x00 \x1c <|endoftext|> it's  12\r\n\n  x ", "de", "b"),
    (6, generate_text(6, 120), "en", "b"),
    (6, generate_text(6, 120), "en", "b"),
    (7, generate_text(7, 90), "en", "a"),
    (7, generate_text(8, 90), "fr", "é"),
    (None, generate_text(9, 80), "en", "a"),
    (-10, generate_text(10, 30_000), "en", "c"),
    (11, "x" * 100_000, "en", "c"),
]
