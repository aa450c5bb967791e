"""Keeping a caller's columns apart from those that an operator adds."""

from __future__ import annotations

from pyspark.sql import DataFrame


def set_aside(df: DataFrame, *needed: str) -> tuple[DataFrame, dict[str, str]]:
    """Give all columns but the ``needed`` ones neutral names.

    Returns the table and the names to restore with ``withColumnsRenamed``. So no
    column of the caller meets one that the operator makes on its way.
    """
    names = {f"extra_{n}": column for n, column in enumerate(df.columns) if column.lower() not in needed}
    return df.withColumnsRenamed({column: extra for extra, column in names.items()}), names
