"""Intermediate results that every executor can read again after another is lost."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame


def checkpoint(frame: DataFrame) -> DataFrame:
    """The same rows, written to the folder in ``spark.checkpoint.dir``; a temporary one where none is set, as on one machine."""
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(context.getConf().get("spark.checkpoint.dir") or tempfile.mkdtemp(prefix="checkpoints-"))
    return frame.checkpoint()
