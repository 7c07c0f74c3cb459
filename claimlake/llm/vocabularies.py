"""Read tokenizer files on the driver, broadcast them, and compile them once per Python worker."""

import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path
from typing import TypeVar

from pyspark.sql import SparkSession

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"

# Several times the size of the largest published vocabularies.
MAX_FILE_BYTES = 128 << 20

Compiled = TypeVar("Compiled")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_VARIABLE)
    if not folder:
        raise ValueError(
            f"Name the folder that holds {name}, or set {TOKENIZER_DIR_VARIABLE}."
        )
    return os.path.join(folder, name)


def make_executor_loader(
    spark: SparkSession, path: str, build: Callable[[bytes], Compiled]
) -> Callable[[], Compiled]:
    """Broadcast a file and return a loader for ``build(content)``. Each worker caches the result across tasks."""
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer")
    content = spark.sparkContext.broadcast(Path(path).read_bytes())
    return lambda: _build_cached(build, content.value)


@lru_cache(maxsize=1)
def _build_cached(build: Callable[[bytes], Compiled], content: bytes) -> Compiled:
    return build(content)
