import pytest


@pytest.fixture
def frame(spark):
    """A DataFrame over several partitions from rows and a DDL schema."""
    return lambda rows, schema, parts=3: spark.createDataFrame(rows, schema).repartition(parts)
