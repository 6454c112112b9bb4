"""Tokenizer vocabulary fixture, loaded from TOKENIZER_DIR."""

import pytest

from tillhouse.llm.bpe import Vocabulary, load_vocabulary
from tillhouse.llm.corpus import tokenizer_file


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_vocabulary(tokenizer_file("byte_bpe_50k.tiktoken"))
