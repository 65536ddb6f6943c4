"""Wholesale order source adapter. A new sales channel needs only an adapter like this one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.money import MONEY, finite_or_null
from tallystar.operators.lookup import Lookup
from tallystar.sources.catalog import TIME, Sources

CHANNEL = "orders"


def transactions(sources: Sources) -> DataFrame:
    """Return all orders, attributed to the customer's nation.

    The source stores numbers as doubles: prices are rounded to four decimal places, line item
    quantities are truncated to integers, and NaN and infinite values become null.
    """
    customer = sources["customer"]
    nation = sources["nation"]
    customer_countries = customer.join(
        nation, F.col("c_nationkey") == F.col("n_nationkey")
    ).select(F.col("c_custkey").alias("customer_id"), F.col("n_name").alias("country"))
    orders = sources["orders"].select(
        F.lit(CHANNEL).alias("channel"),
        F.col("o_orderkey").alias("source_id"),
        F.col("o_orderdate").cast("date").alias("sale_date"),
        F.col("o_custkey").alias("customer_id"),
        finite_or_null(F.col("o_totalprice")).cast(MONEY).alias("amount"),
        F.lit(None).cast(TIME).alias("last_update"),
    )
    units = (
        sources["lineitem"]
        .groupBy(F.col("l_orderkey").alias("source_id"))
        .agg(
            F.sum(finite_or_null(F.col("l_quantity")).cast("long")).alias("units"),
            F.lit(True).alias("has_lines"),
        )
    )
    return (
        Lookup(customer_countries, ["customer_id"], sized_by=[customer, nation])
        .join_to(orders, "left")
        .join(units, "source_id", "left")
        .withColumn("broken_link", F.when(F.col("has_lines").isNull(), "no_lines"))
    )
