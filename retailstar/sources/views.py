"""Exposing tables to ad-hoc SQL.

Analysts query one extract (and, when built, its warehouse) with
``spark.sql`` after the tables are registered as temporary views under their
own names. Views are lazy: a query reads only the columns and rows it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def register_views(tables: dict[str, DataFrame], prefix: str = "") -> list[str]:
    """Register each frame as a temporary view named ``prefix + name``; returns the view names."""
    names = []
    for name, df in tables.items():
        view = f"{prefix}{name}"
        df.createOrReplaceTempView(view)
        names.append(view)
    return names
