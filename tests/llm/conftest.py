import os

import pytest
from hypothesis import settings

settings.register_profile("corpus", deadline=None, database=None, derandomize=True)
settings.load_profile("corpus")


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip(
            "TOKENIZER_DIR must name the folder that holds the SentencePiece model"
        )
    return os.environ["TOKENIZER_DIR"]
