"""Shared fixtures for the corpus tests."""

import pytest

from adtally.llm import parcels


@pytest.fixture(
    params=[parcels.MOST_DIRECT_BUCKETS, 1], ids=["directly", "through_hubs"]
)
def overfull_buckets(monkeypatch, request) -> None:
    """Force a small corpus into many over-capacity buckets, covering both direct and hub routing."""
    monkeypatch.setattr(parcels, "MOST_DIRECT_BUCKETS", request.param)
    monkeypatch.setattr(
        parcels, "buckets_for", lambda num_records: num_records // 5000 + 4
    )
    monkeypatch.setattr(parcels, "RECORDS_PER_BUCKET", 100)
