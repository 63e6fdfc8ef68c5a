"""A tokenizer that is broadcast for use in Spark tasks on any executor."""

import hashlib
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from cellmeter.llm.kernels.encoding import CachingEncoder

MAX_DEFINITION_BYTES = 64 * 1024 * 1024


class Tokenizer:
    """A tokenizer loaded from a ``tokenizers`` JSON file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.

    The file is read on the driver and broadcast. ``version`` combines the file's name with a hash of its
    content. Special-token strings that appear in the input are encoded as ordinary text.
    """

    def __init__(
        self, spark: SparkSession, filename: str, tokenizer_dir: str | None = None
    ):
        path = Path(tokenizer_dir or os.environ.get("TOKENIZER_DIR", ""), filename)
        if path.stat().st_size > MAX_DEFINITION_BYTES:
            raise ValueError(f"{path} is too large to be sent to every executor")
        definition = path.read_bytes()
        self.version = f"{path.stem}@{hashlib.sha256(definition).hexdigest()[:8]}"
        self._shared = spark.sparkContext.broadcast({"definition": definition.decode()})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts inside a task, returning flattened token ids and per-text offsets. Null text has no tokens."""
        # Python workers reuse broadcast values across tasks, which also preserves the encoder's cache.
        state = self._shared.value
        if "encoder" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = CachingEncoder(state["definition"])
        return state["encoder"].encode(texts)
