import os

import pytest
import tokenizers
from pyspark import Broadcast

from stayflow.llm import bpe
from stayflow.llm.session import prepare


@pytest.fixture(scope="session", autouse=True)
def prepared(spark) -> None:
    prepare(spark)


@pytest.fixture(scope="session")
def tokenizer(spark) -> Broadcast:
    return bpe.load_tokenizer(spark)


@pytest.fixture(scope="session")
def library_tokenizer() -> tokenizers.Tokenizer:
    """Load a reference tokenizer with the same vocabulary using the ``tokenizers`` package."""
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY)
    )
