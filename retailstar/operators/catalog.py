"""A description of every column of the warehouse, for its users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.operators.contracts import TableContract

# Sketches of 2^14 registers: a standard error under 1 %, and next to none for columns of few values.
SKETCH_LOG2 = 14


def describe_columns(table: DataFrame, contract: TableContract) -> DataFrame:
    """One row per column: position, type, declared key role, missing values and estimated distinct values.

    All columns are measured in one pass that keeps a fixed-size sketch each.
    """
    parents = {column: parent for column, parent, _ in contract.foreign_keys}
    rows = []
    for position, (name, data_type) in enumerate(table.dtypes, start=1):
        role = "PK" if name == contract.primary_key else "FK" if name in parents else None
        rows.append(F.struct(
            F.lit(contract.name).alias("table_name"), F.lit(name).alias("column_name"), F.lit(position).alias("position"),
            F.lit(data_type).alias("data_type"), F.lit(role).cast("string").alias("key_role"),
            F.lit(parents.get(name) if role == "FK" else None).cast("string").alias("referenced_table"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg(F.col(name).cast("string"), F.lit(SKETCH_LOG2))).cast("double").alias("distinct_values")))
    return table.agg(F.array(*rows).alias("_rows")).select(F.inline("_rows"))
