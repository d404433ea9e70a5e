"""Additional fixtures for the corpus tests."""

from pathlib import Path

import pytest

from brookmill.llm.piece_model import load_model


@pytest.fixture(scope="session")
def small_sample_dir(sample_dir):
    """Return the path of a dataset small enough to compare all pairs and count all windows by brute force."""
    return str(Path(sample_dir).with_name("sf0.001"))


@pytest.fixture(scope="session")
def piece_model():
    return load_model()
