import os
from pathlib import Path

import pytest
import tokenizers

from cellmeter.llm.queries import TOKENIZER_FILE
from cellmeter.llm.tokenizer import Tokenizer


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "3",
        }
    )


@pytest.fixture(scope="session")
def tokenizer(spark) -> Tokenizer:
    return Tokenizer(spark, TOKENIZER_FILE)


@pytest.fixture(scope="session")
def ids_of():
    """Return a reference encoder that gets a full text's token IDs directly from the ``tokenizers`` library."""
    cache = {}

    def encode(text: str | None, file: str = TOKENIZER_FILE) -> list[int]:
        if file not in cache:
            cache[file] = tokenizers.Tokenizer.from_file(
                str(Path(os.environ["TOKENIZER_DIR"], file))
            )
            cache[file].encode_special_tokens = True
        return cache[file].encode(text or "", add_special_tokens=False).ids

    return encode
