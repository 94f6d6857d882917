"""A retail analytics warehouse on Spark.

Turns a retailer's raw extract (orders, lines, payments, shipments, web
sessions, survey answers and master data) into a star schema, KPIs, marts and
dashboard queries, and audits both the source and the load.
"""

from retailstar.config import DEFAULT_CONFIG, WarehouseConfig

__all__ = ["DEFAULT_CONFIG", "WarehouseConfig"]
