import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Make a small table from rows and a schema, spread over a few partitions."""
    return lambda rows, schema: spark.createDataFrame(rows, schema).repartition(3)
