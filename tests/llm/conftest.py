"""Fixtures for the corpus operator tests."""

import pytest


@pytest.fixture
def small_blocks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Split a tiny corpus into many blocks, shards and tiles to simulate a large corpus."""
    monkeypatch.setattr("rainfare.llm.blocks.BLOCK_BYTES", 20_000)
    monkeypatch.setattr("rainfare.llm.jaccard._TILE_SETS", 8)
    monkeypatch.setattr("rainfare.llm.jaccard._TILE_SHINGLES", 500)
