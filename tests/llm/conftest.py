import duckdb
import pytest
from pyspark.sql.functions import lit

from starmart.sources.tables import read_table
from starmart.statements import statement
from tests.llm.made_up import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, make_corpus


@pytest.fixture(scope="session")
def documents(spark, medium_folder):
    return read_table(spark, medium_folder, "documents")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge cases: nulls in every column, empty and very long texts, duplicate rows and ids, conflicting column names."""
    return make_corpus(spark, EDGE_CASE_ROWS).select(
        "*", *(lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_corpus(spark, [])


@pytest.fixture(scope="session")
def mixed_folder(spark, documents, tmp_path_factory):
    """A data folder containing `documents` plus the edge-case documents, which get new unique ids."""
    folder = tmp_path_factory.mktemp("mixed")
    # Phrases that are adjacent, overlap or border on a non-ASCII character.
    phrases = "MIT license-mit LICENSE; cc cc by\nGNU general\tpublic license éapache license mit licenses\nx y\nx y"
    extra_rows = [
        (-index, *row[1:])
        for index, row in enumerate([*EDGE_CASE_ROWS, (0, phrases)], 1)
    ]
    documents.union(make_corpus(spark, extra_rows)).write.parquet(
        f"{folder}/documents.parquet"
    )
    return str(folder)


@pytest.fixture(scope="session")
def answer_of(mixed_folder):
    """Return a function that runs a named reference statement on `mixed_folder` in DuckDB and returns its rows."""
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{mixed_folder}/documents.parquet/*.parquet'"
    )
    return lambda name: connection.sql(statement(name)).fetchall()
