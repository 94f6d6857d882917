"""Erasing the personal data of customers who asked for it, without touching any business figure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from retailstar.sources import publish as PB
from retailstar.sources.raw import RawExtract

ERASED = "ERASED"
# What takes the place of each personal value.
REPLACEMENTS = {"customer_account": {"email": None, "phone": None, "first_name": ERASED, "last_name": ERASED},
                "address": {"line1": ERASED, "line2": None}, "nps_response": {"comment": None}}

PERSONAL_DATA_ERASURE_SQL = """
WITH gone AS (SELECT customer_id FROM customer_account WHERE status = 'I'),
used AS (SELECT customer_id, billing_address_id AS address_id FROM sales_order UNION SELECT customer_id, shipping_address_id FROM sales_order),
own AS (SELECT address_id FROM used WHERE address_id NOT IN (SELECT address_id FROM retail_store)
        GROUP BY 1 HAVING bool_and(customer_id IN (SELECT customer_id FROM gone))),
v AS (SELECT 'customer_account' AS table_name, unnest(['email', 'phone', 'first_name', 'last_name']) AS column_name,
             unnest([email, phone, first_name, last_name]) AS v FROM customer_account WHERE status = 'I'
      UNION ALL SELECT 'address', unnest(['line1', 'line2']), unnest([line1, line2]) FROM address WHERE address_id IN (SELECT address_id FROM own)
      UNION ALL SELECT 'nps_response', 'comment', comment FROM nps_response WHERE customer_id IN (SELECT customer_id FROM gone))
SELECT table_name, column_name, count(*) FILTER (WHERE v <> 'ERASED') AS values_erased FROM v GROUP BY ALL
"""


def addresses_used_only_by(customers: DataFrame, orders: DataFrame, stores: DataFrame) -> DataFrame:
    """``address_id`` of the addresses that orders of ``customers`` (customer_id) name and no one else's do, nor any store has.

    Orders are reduced to different pairs of address and customer first, so
    shared addresses and very active accounts come down to few rows.
    """
    ids = F.explode(F.array_compact(F.array("billing_address_id", "shipping_address_id"))).alias("address_id")
    used = orders.select("customer_id", ids).join(F.broadcast(stores.select("address_id")), "address_id", "left_anti").distinct()
    marked = used.join(customers.select("customer_id", F.lit(True).alias("listed")), "customer_id", "left")
    return marked.groupBy("address_id").agg(F.every(F.col("listed").isNotNull()).alias("only")).where("only").select("address_id")


def erase_personal_data(spark: SparkSession, raw: RawExtract, asked: Column, root: str) -> DataFrame:
    """Writes copies of the tables with personal data, without those of the accounts for which ``asked`` holds.

    The copies become the current version under ``root`` once all are
    written; the originals stay as they are. Returns how many values were
    erased by table and column. On its own copies it finds nothing to erase.
    """
    accounts = raw["customer_account"]
    gone = accounts.where(asked).select("customer_id").distinct()
    keys = {"customer_account": ("customer_id", gone), "nps_response": ("customer_id", gone),
            "address": ("address_id", addresses_used_only_by(gone, raw["sales_order"], raw["retail_store"]))}
    copies, counts = {}, {}
    for table, (key, rows) in keys.items():
        df = raw[table].join(rows.select(F.col(key).alias("erase_key")), F.col(key) == F.col("erase_key"), "left")
        marked = F.col("erase_key").isNotNull()
        counts[table] = Observation(f"{table} {PB.new_version()}")
        found = [F.count_if(marked & (F.col(c) != ERASED)).alias(c) for c in REPLACEMENTS[table]]
        erased = {c: F.when(marked, F.lit(v)).otherwise(F.col(c)) for c, v in REPLACEMENTS[table].items()}
        copies[table] = df.observe(counts[table], *found).withColumns(erased).select(raw[table].columns)
    version = PB.new_version()
    PB.write_tables(copies, root, version)
    PB.publish(spark, root, version, dict.fromkeys(copies))
    rows = [(table, c, counts[table].get[c]) for table, columns in REPLACEMENTS.items() for c in columns]
    return spark.createDataFrame(rows, "table_name string, column_name string, values_erased bigint")
