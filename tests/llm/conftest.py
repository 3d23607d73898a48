import pytest
from tokenizers import Tokenizer

from termweave.llm.pii_examples import generate_synthetic_examples
from termweave.llm.pii_model import train_span_model
from termweave.llm.queries import word_encoding
from termweave.llm.tokens import vocabulary_path


@pytest.fixture(scope="session")
def encoding():
    return word_encoding()


@pytest.fixture(scope="session")
def ids_of():
    """Return a reference encoder that calls the tokenizer directly and appends the end-of-text token ID."""
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="session")
def span_model(spark):
    return train_span_model(generate_synthetic_examples(spark))
