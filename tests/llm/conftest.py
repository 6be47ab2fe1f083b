import pytest
from pyspark.sql import SparkSession


@pytest.fixture
def documents(spark: SparkSession):
    """Make a documents table of (doc_id, text) rows; it has a column that clashes with common names."""

    def make(rows, extra="row string"):
        return spark.createDataFrame([(*r, "x") for r in rows], f"doc_id long, text string, {extra}")

    return make
