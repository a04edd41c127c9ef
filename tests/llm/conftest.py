import pytest

from mailsift.operators import skew


@pytest.fixture
def nothing_broadcast(monkeypatch):
    """Disable broadcasting so every lookup uses the salted join meant for large tables."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)


@pytest.fixture
def tiny_batches(spark):
    """Limit Arrow batches to a few rows so that groups span batch boundaries."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
