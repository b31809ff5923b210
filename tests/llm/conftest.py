"""Fixtures for the corpus tests."""

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def largest_sample_dir(sample_dir: str) -> str:
    """Return the path of the sample warehouse with enough labeled training data for every language."""
    return str(Path(sample_dir).with_name("sf0.1"))
