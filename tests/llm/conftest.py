import pickle

import pytest
from pyspark import SparkContext
from tokenizers import Tokenizer

from shiftproof.llm.queries import TOKENIZER
from shiftproof.llm.vocabularies import resolve_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_path():
    return resolve_tokenizer_path(TOKENIZER)


@pytest.fixture(scope="session")
def encode(tokenizer_path):
    """Return a function that encodes text to token IDs with the tokenizers library."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(autouse=True)
def only_plain_broadcasts(monkeypatch):
    """Reject broadcasts that reference this package, which may not be installed on executors."""
    original_broadcast = SparkContext.broadcast

    def checked_broadcast(sc, value):
        references_package = b"shiftproof" in pickle.dumps(value)
        assert not references_package
        return original_broadcast(sc, value)

    monkeypatch.setattr(SparkContext, "broadcast", checked_broadcast)
