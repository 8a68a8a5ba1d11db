import pytest

from fundlens.llm.queries import TOKENIZER_FILENAME
from fundlens.llm.tokens import resolve_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return resolve_tokenizer_path(TOKENIZER_FILENAME)
