"""Key salting for heavily duplicated rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from starmart.llm.lookups import bloom_anti_join, bloom_semi_join
from starmart.llm.prefix_sums import with_prefix_sums
from starmart.scratch import materialize, materialize_with_cleanup

MAX_ROWS_PER_KEY = 16


def salt_repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Salt `key` wherever more than `MAX_ROWS_PER_KEY` rows share a value.

    `key` must be a 64-bit hash that includes `doc_id`, so hot keys can be found from the ids alone. Only rows with
    hot ids are shuffled, and they are spread across all tasks however many there are. The salted keys do not depend
    on the partitioning.
    """
    hot_ids = materialize(
        df.groupBy("doc_id").count().where(col("count") > MAX_ROWS_PER_KEY)
    )
    if hot_ids.isEmpty():
        return df

    def salt_hot_rows() -> DataFrame:
        helper_columns = {"mark": monotonically_increasing_id(), "one": lit(1)}
        hot_rows = materialize(
            bloom_semi_join(df, hot_ids, "doc_id").withColumns(helper_columns)
        )
        salt = expr(f"before div {MAX_ROWS_PER_KEY}")
        salted_key = when(salt == 0, col(key)).otherwise(xxhash64(key, salt))
        return (
            with_prefix_sums(hot_rows, key, ["mark"], "one")
            .withColumn(key, salted_key)
            .select(*df.columns)
        )

    return bloom_anti_join(df, hot_ids, "doc_id").union(
        materialize_with_cleanup(df.sparkSession, salt_hot_rows)
    )
