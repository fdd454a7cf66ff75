import os

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import documents


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    """Return the directory containing the public tokenizer files."""
    return os.environ.get("TOKENIZER_DIR") or pytest.fail(
        "set TOKENIZER_DIR to the folder of tokenizer files", False
    )


@pytest.fixture
def no_documents(spark) -> DataFrame:
    return documents(spark, [])
