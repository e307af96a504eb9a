import pytest
from pyspark.sql.functions import lit

from pricecast.operators import skew
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, edge_case_rows


@pytest.fixture
def odd_docs(spark):
    """Return ``edge_case_rows`` as a DataFrame, plus columns with conflicting or dotted names."""
    extra_cols = [lit("extra").alias(name) for name in (*CONFLICTING_COLUMNS, "a.b")]
    return documents(spark, edge_case_rows()).select("*", *extra_cols)


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture
def no_broadcasts(monkeypatch, setting):
    """Force every join onto the code path for tables that are too large to broadcast."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", -1)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 10)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
