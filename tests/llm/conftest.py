import pytest

from parcelval.llm import recipe
from parcelval.operators import joins


@pytest.fixture(scope="session")
def vocabulary(spark):
    return recipe.vocabulary(spark)


@pytest.fixture
def as_if_large(monkeypatch, set_option):
    """Force the large-input code paths by disabling broadcast joins and partition coalescing."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
