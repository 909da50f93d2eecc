"""Shared helpers for tests of the corpus operators."""

from __future__ import annotations

import os

import pytest

from barsmith.sources.tables import ship_package


@pytest.fixture(scope="session")
def cluster(spark):
    """A session whose tasks can import the package."""
    ship_package(spark)
    return spark


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")
