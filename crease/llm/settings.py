"""Paths that the text operators take from the environment, and settings of the session they change for a while."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def tokenizer_path(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """``path``, or the file ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


@contextmanager
def small_batches(spark: SparkSession, size: str = "2m") -> Iterator[None]:
    """Hand Python workers at most ``size`` of text at once in the jobs that run inside."""
    before = spark.conf.get(_BATCH_BYTES)
    spark.conf.set(_BATCH_BYTES, size)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES, before)
