"""Special prices by price list: the version in force, and how prices changed from version to version.

A price list has dated versions, each with prices or discounts for some products.  The extract repeats the list and the
version on every row, and some rows twice.  Version numbers are not in order of time; ``dtvigor``, the first day in force, is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsflow.sources.tables import read_table

AS_OF = dt.date(2026, 2, 1)


def current_price_exceptions(spark: SparkSession, root: str, as_of: dt.date = AS_OF, codtab: int | None = None) -> DataFrame:
    """One row per list and product priced in the list's newest version that is in force at ``as_of``.

    A list without such a version keeps one row, with nulls after its name.  ``codtab`` narrows to one list.
    """
    rows = read_table(spark, root, "price_exception").distinct()
    if codtab is not None:
        rows = rows.filter(F.col("codtab") == codtab)
    in_force = rows.filter(F.to_date("dtvigor") <= F.lit(as_of))
    # One row per list, whatever the number of its prices.
    newest = in_force.groupBy("codtab").agg(F.max(F.struct("dtvigor", "nutab")).alias("v")).select("codtab", "v.dtvigor", "v.nutab")
    prices = in_force.join(newest, ["codtab", "dtvigor", "nutab"]).select("codtab", "nutab", "dtvigor", "codprod", "vlrvenda", "percdesc", "tipo")
    return rows.select("codtab", "nometab").distinct().join(prices, "codtab", "left")


CURRENT_PRICE_EXCEPTIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM price_exception),
v AS (SELECT *, dense_rank() OVER (PARTITION BY codtab ORDER BY dtvigor DESC, nutab DESC) AS age FROM r WHERE dtvigor < DATE '2026-02-02')
SELECT l.codtab, l.nometab, v.nutab, v.dtvigor, v.codprod, v.vlrvenda, v.percdesc, v.tipo
FROM (SELECT DISTINCT codtab, nometab FROM r) l LEFT JOIN v ON v.codtab = l.codtab AND v.age = 1"""


def price_change_history(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Every change of a product's price in a list until ``as_of``, with the price before and the change in percent.

    Versions without a price for the product are passed over, so each price is compared with the latest one before it.
    """
    prices = (read_table(spark, root, "price_exception").select("codtab", "codprod", "dtvigor", "vlrvenda").dropna()
              .filter(F.col("dtvigor") < F.lit(as_of + dt.timedelta(days=1))).distinct())
    versions = Window.partitionBy("codtab", "codprod").orderBy("dtvigor")
    change = (F.col("vlrvenda") - F.col("previous")).cast("double") * 100
    return (prices.withColumn("previous", F.lag("vlrvenda").over(versions)).filter(F.col("vlrvenda") != F.col("previous"))
            .select("codtab", "codprod", F.col("dtvigor").alias("since"), "previous", "vlrvenda",
                    F.try_divide(change, F.col("previous").cast("double")).alias("change_pct")))


PRICE_CHANGE_HISTORY_SQL = """
WITH p AS (SELECT DISTINCT codtab, codprod, dtvigor, vlrvenda FROM price_exception
           WHERE codprod IS NOT NULL AND vlrvenda IS NOT NULL AND dtvigor < DATE '2026-02-02')
SELECT a.codtab, a.codprod, a.dtvigor AS since, b.vlrvenda AS previous, a.vlrvenda,
       CASE WHEN b.vlrvenda <> 0 THEN 100 * (a.vlrvenda - b.vlrvenda)::DOUBLE / b.vlrvenda::DOUBLE END AS change_pct
FROM p a JOIN p b ON b.codtab = a.codtab AND b.codprod = a.codprod
  AND b.dtvigor = (SELECT max(dtvigor) FROM p c WHERE c.codtab = a.codtab AND c.codprod = a.codprod AND c.dtvigor < a.dtvigor)
WHERE a.vlrvenda <> b.vlrvenda"""
