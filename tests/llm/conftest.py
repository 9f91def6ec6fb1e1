"""Shared tokenizer vocabulary fixture."""

import pytest

from staylens.llm.queries import read_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return read_vocabulary()
