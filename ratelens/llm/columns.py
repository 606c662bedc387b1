"""Keeps the columns that an operator only hands on out of its way."""

from __future__ import annotations

from pyspark.sql import DataFrame


def set_aside(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with all columns but ``doc_id`` and ``text`` under names that no operator uses, and how to rename them back."""
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    aside = {name: f"handed on {k}" for k, name in enumerate(others)}
    return docs.withColumnsRenamed(aside), {new: name for name, new in aside.items()}
