"""Fixtures for the corpus operators."""

import pytest

from tests.conftest import sample_folder


@pytest.fixture(scope="session")
def largest_sample_dir():
    return sample_folder("sf0.1")
