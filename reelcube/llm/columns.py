"""Columns of documents that come with columns of their own, whatever their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """A column by its exact name, which may hold dots or quotes."""
    return F.col(f"`{name.replace('`', '``')}`")


def own_columns(documents: DataFrame, *without: str) -> list[Column]:
    """All columns of ``documents`` in their order, but for those named."""
    return [column(name) for name in documents.columns if name not in without]
