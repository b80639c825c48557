"""Replace PII with keyed, format-preserving pseudonyms.

A pseudonym depends only on the key and the value. Equal values therefore get the same pseudonym across documents,
tasks and runs without a lookup table or a shuffle, and distinct values never collide.
"""

import json
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, size, to_json, when

from starmart.llm.batches import map_texts
from starmart.llm.feistel import FeistelCipher
from starmart.llm.personal_formats import PII_FORMATS, PII_PREFILTER_PATTERN

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_REWRITE_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": _SPANS_TYPE})


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace every valid `PII_FORMATS` match in `text`, and add `pii_spans` and the span count `n_pii`.

    Each span holds a pseudonym's `kind`, `start` and `end`, with zero-based character offsets into the new text.
    Numbers with a bad checksum and invalid dates are not replaced. Texts without PII, including null and empty
    ones, are unchanged and have no spans. Anyone with `key` can recover the originals using `depseudonymise`.
    """
    cipher = FeistelCipher(key)

    def rewrite_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _apply_replacements(text, _find_replacements(text, cipher))
                for text in texts.to_pylist()
            ],
            _REWRITE_RESULT_TYPE,
        )

    rewritten = map_texts(
        rewrite_batch,
        _REWRITE_RESULT_TYPE,
        _text_or_null(col("text").rlike(PII_PREFILTER_PATTERN)),
    )
    spans = rewritten["spans"]
    return docs.withColumns(
        {
            "text": coalesce(rewritten["text"], "text"),
            "pii_spans": spans,
            "n_pii": size(spans),
        }
    )


def depseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Restore the original documents, given the same key that was passed to `pseudonymise`."""
    cipher = FeistelCipher(key, inverse=True)
    permute_by_kind = {
        pii_format.kind: pii_format.permute for pii_format in PII_FORMATS
    }

    def restore_text(text: str, spans_json: str) -> str | None:
        spans = [
            (span["start"], span["end"], span["kind"])
            for span in json.loads(spans_json or "[]")
        ]
        replacements = [
            (start, end, kind, permute_by_kind[kind](text[start:end], cipher))
            for start, end, kind in spans
        ]
        return _apply_replacements(text, replacements)[0]

    def restore_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(restore_text, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    restored = map_texts(
        restore_batch,
        pa.string(),
        _text_or_null(size("pii_spans") > 0),
        to_json("pii_spans"),
    )
    return docs.withColumn("text", coalesce(restored, "text")).drop(
        "pii_spans", "n_pii"
    )


def _text_or_null(condition: Column) -> Column:
    """Return `text` where `condition` holds, else null, to avoid serializing unaffected texts to Python and back."""
    return when(condition, col("text"))


def _find_replacements(
    text: str, cipher: FeistelCipher
) -> list[tuple[int, int, str, str]]:
    """Return (start, end, kind, pseudonym) for each valid PII value, sorted by position.

    A match may fail validation only because it includes an adjacent token, such as the year before a card number or
    the amount after an IBAN. It is therefore retried without its trailing groups, then the search resumes inside it.
    """
    replacements = []
    matched_mask = bytearray(len(text))
    for kind, pattern, permute in PII_FORMATS if text else ():
        match = pattern.search(text)
        while match:
            start, end = match.span("value")
            if not any(matched_mask[start:end]) and (
                pseudonym := permute(match["value"], cipher)
            ):
                matched_mask[start:end] = b"\1" * (end - start)
                replacements.append((start, end, kind, pseudonym))
                match = pattern.search(text, end)
            else:
                shorter_match = pattern.match(
                    text, match.start(), max(text.rfind(" ", start, end), start)
                )
                match = shorter_match or pattern.search(text, match.start() + 1)
    return sorted(replacements)


def _apply_replacements(
    text: str, replacements: Iterable[tuple[int, int, str, str]]
) -> tuple[str | None, list[tuple]]:
    """Return the rewritten text (None if there are no replacements) and the spans of the replacements in it."""
    parts, spans, cursor, shift = [], [], 0, 0
    for start, end, kind, new in replacements:
        parts += [text[cursor:start], new]
        spans.append((kind, start + shift, start + shift + len(new)))
        cursor = end
        shift = shift + len(new) - (end - start)
    return "".join([*parts, text[cursor:]]) if spans else None, spans
