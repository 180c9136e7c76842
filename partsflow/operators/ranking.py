"""Rankings, global running totals, ABC curves and "top n plus Others".

None of these puts an unbounded set of rows into one task:

* top-n uses ``orderBy(...).limit(n)`` (per-partition top-n, then a merge of
  at most ``n`` rows per partition), and numbers only those ``n`` rows;
* the global running total range-partitions the rows, totals each range,
  broadcasts the per-range prefix offsets (one row per partition, a bounded
  table) and runs the cumulative window inside each range only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partsflow.session import stage


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` numbered 1..n; ``order`` must break all ties."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def count_rows(df: DataFrame) -> Column:
    """Number of rows of ``df`` as a scalar-subquery column."""
    return df.agg(F.count(F.lit(1))).scalar()


def running_total(df: DataFrame, value: str, order: Sequence[Column], out: str = "running") -> DataFrame:
    """Add ``out`` = sum of ``value`` over all rows up to and including this one in ``order``.

    ``order`` must be a total order.  Rows are range-partitioned by ``order`` so
    that each partition holds one contiguous slice, and written with their slice
    number, which the totals and the running sums then agree on; each slice is summed, the
    exclusive prefix of slice sums (one row per partition) is broadcast back,
    and the running sum is finished inside every slice.
    """
    ranged = stage(df.sparkSession, df.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id()), "slices")
    slice_totals = ranged.groupBy("_slice").agg(F.sum(value).alias("_slice_total"))
    offsets = slice_totals.select(
        "_slice",
        F.coalesce(
            F.sum("_slice_total").over(
                Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.withColumn("_local", F.sum(value).over(within))
                  .join(F.broadcast(offsets), "_slice")
                  .withColumn(out, F.col("_local") + F.col("_offset"))
                  .drop("_slice", "_local", "_offset"))


def abc_classes(totals: DataFrame, key: str, value: str, a: int = 80, b: int = 95,
                class_col: str = "abc_class") -> DataFrame:
    """Classify each item by the running share of ``value`` (descending, ties by ``key``).

    The running share includes the item itself: A when it is at most ``a``
    percent of the total, B up to ``b``, else C; everything is C when the total
    is zero.  Comparisons are done as ``100 * running <= a * total`` so the
    boundaries are exact in decimal arithmetic.
    """
    total = totals.agg(F.sum(value)).scalar()
    ranked = running_total(totals, value, [F.col(value).desc(), F.col(key).asc()])
    return ranked.withColumn(
        class_col,
        F.when((total == 0) | total.isNull(), F.lit("C"))
         .when(F.col("running") * 100 <= total * a, F.lit("A"))
         .when(F.col("running") * 100 <= total * b, F.lit("B"))
         .otherwise(F.lit("C"))).drop("running")


def abc_summary(classified: DataFrame, value: str, count_col: str, value_col: str,
                class_col: str = "abc_class") -> DataFrame:
    """Always three rows A, B, C: item count, value and share of the total value."""
    per_class = classified.groupBy(class_col).agg(
        F.count(F.lit(1)).alias(count_col), F.sum(value).alias(value_col))
    total = classified.agg(F.sum(value).alias("_total"))
    classes = total.select(F.explode(F.array(F.lit("A"), F.lit("B"), F.lit("C"))).alias(class_col),
                           "_total")
    zero_value = F.lit(0).cast(per_class.schema[value_col].dataType)
    return (classes.join(per_class, class_col, "left")
            .select(class_col,
                    F.coalesce(F.col(count_col), F.lit(0).cast("bigint")).alias(count_col),
                    F.coalesce(F.col(value_col), zero_value).alias(value_col),
                    F.coalesce(F.try_divide(F.coalesce(F.col(value_col), zero_value) * 100,
                                            F.col("_total")).cast("double"),
                               F.lit(0.0)).alias("share_pct"))
            .orderBy(class_col))


def top_with_others(grouped: DataFrame, label: str, value: str, n: int,
                    others_label: str = "Outros", rank_col: str | None = "rank") -> DataFrame:
    """Top ``n`` groups by ``value`` (ties by ``label``) plus one Others row for the rest.

    The Others row sums every group outside the top ``n`` and is present only
    when that sum is positive; its rank is ``n + 1``.
    """
    order = [F.col(value).desc(), F.col(label).asc()]
    top = grouped.orderBy(*order).limit(n)
    total = grouped.agg(F.sum(value)).scalar()
    others = (top.agg(F.coalesce(F.sum(value), F.lit(0)).alias("_top"))
                 .select(F.lit(others_label).alias(label),
                         (total - F.col("_top")).cast(grouped.schema[value].dataType).alias(value))
                 .filter(F.col(value) > 0))
    if rank_col is None:
        return top.select(label, value).unionByName(others)
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return (ranked.select(rank_col, label, value)
            .unionByName(others.select(F.lit(n + 1).alias(rank_col), label, value)))
