import pytest
from tokenizers import Tokenizer

from pickpace.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from pickpace.llm.vocabulary import resolve_tokenizer_path


@pytest.fixture(scope="session")
def byte_tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def word_tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
