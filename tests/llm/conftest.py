"""Shared fixtures for the corpus tests."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from tallymart.llm.queries import BYTE_LEVEL_TOKENIZER, tokenizer_path


@pytest.fixture(scope="session")
def sample(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def byte_level() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(BYTE_LEVEL_TOKENIZER))
