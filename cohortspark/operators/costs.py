"""What encounters cost: billed items priced by institution and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks that share the charges of one item, institution and month.
SHARES = 16


def encounter_costs(charges: DataFrame, item_costs: DataFrame) -> DataFrame:
    """Price every charge at its item's cost of that month and total them.

    ``charges`` has the columns of the ``charges`` extract (``pie_id, service_date,
    cdm_code, institution``), a row per charge; ``item_costs`` those of the ``cost``
    extract (``cdm_code, institution, yearmo, total_cost``). A charge costs the
    ``total_cost`` of the item with the same code and institution in the month of
    its date, the highest if several are listed; without one it is ``uncosted``.
    Returns ``pie_id, charges, uncosted, total_cost`` per encounter; the total is
    NULL if nothing could be priced.

    Equal charges of an encounter are counted before they meet the prices, and an
    item's charges are shared by encounter over ``SHARES`` tasks, so a few items
    that dominate a month spread out.
    """
    keys = ["cdm_code", "institution", "yearmo"]
    counted = charges.groupBy("pie_id", "cdm_code", "institution", F.date_trunc("month", "service_date").alias("yearmo")).count()
    prices = (item_costs.groupBy(*keys).agg(F.max("total_cost").alias("price"))
              .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))))
    priced = (counted.withColumn("share", F.pmod(F.hash("pie_id"), F.lit(SHARES)))
              .join(prices, [*keys, "share"], "left"))
    return priced.groupBy("pie_id").agg(
        F.sum("count").alias("charges"), F.sum(F.when(F.col("price").isNull(), F.col("count")).otherwise(0)).alias("uncosted"),
        F.sum(F.col("price") * F.col("count")).alias("total_cost"))
