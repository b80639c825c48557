"""Column expressions shared by all corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from starmart.functions.digests import digest


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def fingerprint() -> Column:
    """Return a `fingerprint` column: a 128-bit digest used in place of the text to reduce shuffle size."""
    return struct(*digest(text_or_empty())).alias("fingerprint")


def packed(df: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Pack all input columns into a `row` struct alongside `working_cols`, avoiding column name collisions."""
    return df.select(struct("*").alias("row"), *working_cols)


def unpack_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Expand the `row` struct of a `packed` DataFrame and append `result_cols`, replacing same-named columns."""
    replaced_cols = {name.lower() for name in result_cols}
    original_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in replaced_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in original_cols), *result_cols
    )
