import pyarrow as pa
import pytest


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def make_docs(spark):
    """Return a factory that builds a documents DataFrame with a few partitions from (doc_id, text) pairs."""

    def create_docs_df(rows):
        schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        return spark.createDataFrame(table).coalesce(3)

    return create_docs_df
