"""Fixtures for the corpus tests."""

import pytest

from cartwake.operators import joins
from tests.helpers import configured
from tests.llm.corpora import LARGE_SCALE_CONF


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Force every operator onto its large-scale code path, where no table that grows with the corpus is broadcast."""
    monkeypatch.setattr(joins.broadcast_if_small, "__defaults__", (-1,))
    with configured(spark, LARGE_SCALE_CONF):
        yield
