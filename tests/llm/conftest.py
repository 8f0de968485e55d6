import duckdb
import pytest


@pytest.fixture(scope="session")
def corpus_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each sample corpus table."""
    connection = duckdb.connect()
    for name in (
        "documents",
        "labels",
        "benchmark",
        "pages",
        "embeddings",
        "conversations",
    ):
        connection.execute(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
    return connection
