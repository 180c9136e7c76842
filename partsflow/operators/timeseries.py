"""Time buckets, gap filling, pivots and period comparison.

Calendars are generated from the data's own bounds with ``sequence`` and
``explode`` (one row per day, week or month of the covered span, so their
size is bounded by the time range, not by the data volume) and left-joined
to the aggregated buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def iso_weekday(col: Column) -> Column:
    """1 = Monday .. 7 = Sunday."""
    return ((F.dayofweek(col) + 5) % 7 + 1).cast("int")


def week_ending_sunday(col: Column) -> Column:
    """The Sunday on or after the date."""
    d = F.to_date(col)
    return F.date_add(d, (7 - iso_weekday(d)) % 7)


def bucket(col: str, freq: str) -> Column:
    if freq == "D":
        return F.to_date(F.col(col))
    if freq == "W":
        return week_ending_sunday(F.col(col))
    if freq == "M":
        return F.last_day(F.col(col))
    raise ValueError(f"unknown frequency {freq!r}")


def _calendar(bounds: DataFrame, freq: str, out: str) -> DataFrame:
    if freq == "M":
        months = F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH"))
        return bounds.select(F.last_day(F.explode(months)).alias(out))
    step = F.expr("INTERVAL 7 DAYS") if freq == "W" else F.expr("INTERVAL 1 DAY")
    return bounds.select(F.explode(F.sequence("lo", "hi", step)).alias(out))


def resample(df: DataFrame, date_col: str, value_col: str, freq: str = "D", agg: str = "sum",
             fill: bool = True, out_date: str = "period", out_value: str = "value") -> DataFrame:
    """Aggregate ``value_col`` per day, week (closing Sunday) or month (last day).

    With ``fill`` every bucket between the first and last one with data is
    present, empty ones as 0.  Each row also carries the series' total, mean,
    min and max (empty buckets included).
    """
    aggs = {"sum": F.sum(value_col), "mean": F.avg(value_col), "count": F.count(F.lit(1))}
    buckets = df.filter(F.col(date_col).isNotNull()).groupBy(bucket(date_col, freq).alias(out_date)) \
                .agg(aggs[agg].alias(out_value))
    value_type = buckets.schema[out_value].dataType
    series = buckets
    if fill:
        bounds = buckets.agg(F.min(out_date).alias("lo"), F.max(out_date).alias("hi"))
        series = (_calendar(bounds, freq, out_date).join(buckets, out_date, "left")
                  .select(out_date, F.coalesce(out_value, F.lit(0).cast(value_type)).alias(out_value)))
    whole = Window.partitionBy()  # one row per bucket of the covered span
    return series.select(
        out_date, out_value,
        F.sum(out_value).over(whole).cast(value_type).alias("total"),
        F.avg(F.col(out_value).cast("double")).over(whole).alias("mean"),
        F.min(out_value).over(whole).alias("min"),
        F.max(out_value).over(whole).alias("max"))


def heatmap(df: DataFrame, row: str, col: str, value: str, agg: str = "sum",
            out_value: str = "value") -> DataFrame:
    """Long-form pivot: every (row, col) pair of values seen anywhere, missing cells 0.

    ``groupBy(row).pivot(col)`` fills the grid (the column values are
    collected once, a bounded list), then ``unpivot`` returns it to long form
    with the smallest and greatest cell repeated on each row.
    """
    fn = {"sum": F.sum, "mean": F.avg}[agg]
    wide = df.groupBy(row).pivot(col).agg(fn(value))
    cells = [c for c in wide.columns if c != row]
    value_type = wide.schema[cells[0]].dataType if cells else df.schema[value].dataType
    filled = wide.fillna(0, subset=cells) if cells else wide
    long = filled.unpivot([row], cells, col, out_value)
    long = long.select(row, F.col(col).cast(df.schema[col].dataType).alias(col),
                       F.col(out_value).cast(value_type).alias(out_value))
    whole = Window.partitionBy()  # one row per grid cell
    return long.select(row, col, out_value,
                       F.min(out_value).over(whole).alias("min_cell"),
                       F.max(out_value).over(whole).alias("max_cell"))


def compare_periods(current: DataFrame, previous: DataFrame, value: str, agg: str = "sum") -> DataFrame:
    """One row: current and previous aggregate, change, percent change and direction.

    A zero previous value gives 100 when current is positive, else 0; ``count``
    counts rows.
    """
    def measure(df: DataFrame) -> Column:
        if agg == "count":
            return F.count(F.lit(1))
        fn = {"sum": F.sum, "mean": F.avg}[agg]
        return F.coalesce(fn(value), F.lit(0))

    value_type = current.select(measure(current).alias("v")).schema["v"].dataType
    prev = previous.agg(measure(previous).cast(value_type)).scalar()
    cur = current.agg(measure(current).cast(value_type).alias("current"))
    change = F.col("current") - F.col("previous")
    return cur.select("current", prev.alias("previous")).select(
        "current", "previous", change.cast(value_type).alias("change"),
        F.when(F.col("previous") == 0, F.when(F.col("current") > 0, F.lit(100.0)).otherwise(F.lit(0.0)))
         .otherwise(F.try_divide(change * 100, F.col("previous")).cast("double")).alias("change_pct"),
        F.when(change > 0, F.lit("up")).when(change < 0, F.lit("down")).otherwise(F.lit("stable"))
         .alias("direction"))
