"""Deduplication of a stream of raw rows.

Duplicates can arrive arbitrarily late, so keys never expire. A 16-byte digest of each record is stored in a
table that is published in the same release as the micro-batch's output. The streaming queries are therefore
stateless, and can be restarted on a cluster of any size.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json

from starmart.functions.digests import digest
from starmart.operators.joins import fits_broadcast
from starmart.plans.intake.records import clean_payroll
from starmart.schema import CLEANED_COLUMNS, RECORD_COLUMNS
from starmart.scratch import materialize
from starmart.session import run_concurrently
from starmart.sources.releases import Release
from starmart.streaming.runtime import BatchHandler

SEEN_TABLE = "seen_records"

_DIGEST_COLUMNS = ["high", "low"]


def with_deduplication(handler: BatchHandler) -> BatchHandler:
    """Wrap `handler` so that raw rows are cleaned and deduplicated across micro-batches before it receives them."""

    def deduplicate_batch(release: Release, raw_df: DataFrame) -> None:
        release.create(SEEN_TABLE, "high bigint, low bigint")
        incoming = materialize(
            clean_payroll(raw_df).select("*", *digest(to_json(struct(*RECORD_COLUMNS))))
        )
        seen = release.table(SEEN_TABLE)
        # For a small batch, a semi join filters the stored digests without a shuffle. A large one uses a sort-merge join.
        seen = (
            seen.join(incoming, _DIGEST_COLUMNS, "semi")
            if fits_broadcast(incoming)
            else seen.hint("merge")
        )
        new_records = incoming.join(seen, _DIGEST_COLUMNS, "anti")
        run_concurrently(
            release.spark,
            lambda: release.append(SEEN_TABLE, new_records.select(*_DIGEST_COLUMNS)),
            lambda: handler(release, new_records.select(*CLEANED_COLUMNS)),
        )

    return deduplicate_batch
