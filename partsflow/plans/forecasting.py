"""Daily demand series, their quality, and demand forecasts for every product at once.

The series of a product is its daily sold quantity from its first to its last
sale, gaps filled with zero, outliers replaced by the median and trimmed to
the last 730 days.  Series are small (one row per day) whatever the sales
volume, because the lines are first reduced to ``(product, day)`` with a
map-side partial aggregation; a product holding a large share of all lines
therefore costs no more than any other after that first step.

Models are fitted per product in Python workers (``mapInPandas`` over one row
per product with its days of sales, at most 730), written as a parameter table
(which also cuts the lineage before prediction), and turned into forecasts
with ``mapInPandas`` over the model rows.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from partsflow.operators.calendar import holiday_calendar
from partsflow.operators.demand_model import (
    BACKTEST_SCHEMA, EPOCH, FORECAST_SCHEMA, HOLIDAY_NAMES, MAX_PERIODS, MIN_SALES_DAYS, MODEL_SCHEMA, N_WEEKLY, N_YEARLY, WEEKLY_ORDER,
    backtest_batches, fit_batches, forecast_batches,
)
from partsflow.operators.filters import optional_filters
from partsflow.operators.timeseries import iso_weekday
from partsflow.operators.ranking import top_n
from partsflow.operators.totals import with_totals
from partsflow.operators.versions import latest_version
from partsflow.plans.common import CURRENT_DOCUMENTS_CTE, load_sales_lines
from partsflow.plans.purchasing import open_order_lines
from partsflow.session import one_thread_per_worker, work_folder
from partsflow.sources.tables import read_table

MAX_DAYS = 730
# Columns of ``sold_days`` that the series are filled from.
SOLD = ("codprod", "start", "sold.i AS i", "sold.y AS y", "unsold.y AS unsold")
AS_OF = dt.date(2026, 2, 1)


def daily_quantities(spark: SparkSession, root: str, until: dt.date | None = None) -> DataFrame:
    """Sold quantity per product and day, from distinct lines of current confirmed sales documents, before ``until`` if set."""
    lines = optional_filters(load_sales_lines(spark, root, carry=["dtneg"]), below={"dtneg": until})
    return (lines.groupBy("codprod", F.to_date("dtneg").alias("ds"))
                 .agg(F.sum("qtdneg").cast("double").alias("raw")))


def sold_days(spark: SparkSession, root: str, max_days: int = MAX_DAYS, z: float = 3.0,
              products: list[int] | None = None, until: dt.date | None = None) -> DataFrame:
    """One row per product: its kept days with sales as arrays, from sales before ``until`` if set.

    Columns: ``codprod``, ``start`` (first kept day), ``sold`` (``i``, days after ``start``, ascending; ``y``, with outliers
    replaced; the flag ``replaced``), ``unsold`` (``y`` and ``replaced`` of every day in between) and ``sales_days`` (days
    with a sales line over the whole span).  The last day is always one with sales.

    Everything is computed in one aggregation of the ``(product, day)`` table:
    mean and sample deviation from sums, and the median from the sorted observed
    values plus the number of unobserved (zero) days.
    """
    raw = daily_quantities(spark, root, until)
    if products is not None:
        raw = raw.filter(F.col("codprod").isin(products))
    # An exchange of fixed size: adaptive coalescing sees only a few bytes per product and would
    # leave the arrays, and the models fitted from them, to a handful of tasks.
    raw = raw.repartition(max(8, 4 * spark.sparkContext.defaultParallelism), "codprod")
    per = raw.groupBy("codprod").agg(
        F.min("ds").alias("lo"), F.max("ds").alias("hi"),
        F.array_sort(F.collect_list(F.struct("ds", "raw"))).alias("entries"),
        F.array_sort(F.collect_list("raw")).alias("sorted"), F.count(F.lit(1)).alias("sales_days"),
        F.sum("raw").alias("total"), F.sum(F.col("raw") * F.col("raw")).alias("sumsq"))
    n = (F.datediff("hi", "lo") + 1).cast("double")
    mean = F.col("total") / n
    std = F.when(n > 1, F.sqrt(F.greatest((F.col("sumsq") - F.col("total") * mean) / (n - 1), F.lit(0.0))))
    zeros_added = F.col("_n") - F.col("sales_days")
    negatives = F.size(F.filter("sorted", lambda v: v < 0))
    observed_zeros = F.size(F.filter("sorted", lambda v: v == 0))

    def order_stat(p):
        """The ``p``-th (0-based) smallest value of the filled series."""
        return (F.when(p < negatives, F.element_at("sorted", (p + 1).cast("int")))
                 .when(p < negatives + observed_zeros + zeros_added, F.lit(0.0))
                 .otherwise(F.element_at("sorted", (p - zeros_added + 1).cast("int"))))

    start = F.greatest("lo", F.date_sub("hi", max_days - 1))
    stats = per.withColumn("_n", n.cast("int")).select(
        "codprod", "sales_days", mean.alias("_mean"), std.alias("_std"),
        ((order_stat(F.floor((F.col("_n") - 1) / 2)) + order_stat(F.floor(F.col("_n") / 2))) / 2).alias("_median"),
        start.alias("start"),
        # The kept entries as day offsets from ``start`` (ascending) and their quantities.
        F.transform(F.filter("entries", lambda e: e["ds"] >= start),
                    lambda e: F.struct(F.datediff(e["ds"], start).alias("i"), e["raw"].alias("v"))).alias("_kept"))

    def outlier(v):
        return F.col("_std").isNotNull() & (F.col("_std") != 0) & (F.abs(v - F.col("_mean")) / F.col("_std") > z)

    def day(v):
        return [F.when(outlier(v), F.col("_median")).otherwise(v).alias("y"), outlier(v).alias("replaced")]

    return stats.select(
        "codprod", "start", F.transform("_kept", lambda e: F.struct(e["i"].alias("i"), *day(e["v"]))).alias("sold"),
        F.struct(*day(F.lit(0.0))).alias("unsold"), F.col("sales_days").cast("int").alias("sales_days"))


def product_series(spark: SparkSession, root: str, max_days: int = MAX_DAYS, z: float = 3.0) -> DataFrame:
    """One row per product: its kept days as arrays.

    Columns: ``codprod``, ``start`` (first kept day), ``y`` (filled, outliers
    replaced), ``replaced`` and ``observed`` (per-day flags) and ``sales_days``
    (days with a sales line over the whole filled span).  Arrays hold one entry
    per calendar day of the product's span, so their size is bounded by the
    time range, not by volume.
    """
    # Densify in one pass: each day with sales is preceded by the days since the previous one.
    # (A lookup per calendar day would scan the product's entries for every day.)
    previous = F.concat(F.array(F.lit(-1)), F.slice(F.col("sold.i"), 1, F.greatest(F.size("sold") - 1, F.lit(0))))

    def dense(gap_value, value):
        return F.flatten(F.zip_with("sold", previous, lambda e, p: F.concat(
            F.array_repeat(gap_value, e["i"] - p - 1), F.array(value(e)))))

    return sold_days(spark, root, max_days, z).select(
        "codprod", "start", dense(F.col("unsold.y"), lambda e: e["y"]).alias("y"),
        dense(F.col("unsold.replaced"), lambda e: e["replaced"]).alias("replaced"),
        dense(F.lit(False), lambda e: F.lit(True)).alias("observed"), "sales_days")


def explode_series(rows: DataFrame) -> DataFrame:
    """Per-product series rows to one row per ``(codprod, ds)``."""
    return (rows.select("codprod", "start", "sales_days",
                        F.posexplode(F.arrays_zip("y", "replaced", "observed")).alias("_i", "_v"))
                .select("codprod", F.date_add("start", F.col("_i")).alias("ds"), F.col("_v.y").alias("y"),
                        F.col("_v.replaced").alias("replaced"), F.col("_v.observed").alias("observed"),
                        "sales_days"))


def demand_series(spark: SparkSession, root: str, max_days: int = MAX_DAYS, z: float = 3.0) -> DataFrame:
    """``(codprod, ds, y, replaced, observed, sales_days)`` for every product.

    ``observed`` marks days that had a sales line before filling and
    ``sales_days`` counts them over the whole filled series.
    """
    return explode_series(product_series(spark, root, max_days, z))


def daily_product_demand(spark: SparkSession, root: str) -> DataFrame:
    """Daily demand per product: filled, outliers replaced by the median, last 730 days."""
    return demand_series(spark, root).select("codprod", "ds", "y", "replaced")


SERIES_CTES = "WITH " + CURRENT_DOCUMENTS_CTE + """,
lines AS (SELECT DISTINCT i.*, h.dtneg FROM doc_item i JOIN cur h USING (nunota)
          WHERE h.tipmov = 'V' AND h.statusnota = 'L'),
raw AS (SELECT codprod, dtneg::DATE AS ds, sum(qtdneg)::DOUBLE AS raw FROM lines GROUP BY 1, 2),
bounds AS (SELECT codprod, min(ds) AS lo, max(ds) AS hi FROM raw GROUP BY 1),
days AS (SELECT codprod, hi, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS ds FROM bounds),
filled AS (SELECT d.codprod, d.ds, d.hi, coalesce(r.raw, 0) AS y, r.raw IS NOT NULL AS observed
           FROM days d LEFT JOIN raw r USING (codprod, ds)),
stats AS (SELECT codprod, avg(y) AS m, stddev_samp(y) AS s, median(y) AS med FROM filled GROUP BY 1),
series AS (
  SELECT f.codprod, f.ds,
         CASE WHEN s IS NOT NULL AND s <> 0 AND abs(y - m) / s > 3 THEN med ELSE y END AS y,
         coalesce(s IS NOT NULL AND s <> 0 AND abs(y - m) / s > 3, false) AS replaced, observed
  FROM filled f JOIN stats USING (codprod) WHERE f.ds > f.hi - INTERVAL 730 DAY)
"""

DAILY_PRODUCT_DEMAND_SQL = SERIES_CTES + "SELECT codprod, ds, y, replaced FROM series"


def series_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per product series: length, range, central values, spread, zeros and missing days."""
    series = demand_series(spark, root)
    agg = series.groupBy("codprod").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("ds").alias("first_day"), F.max("ds").alias("last_day"),
        F.avg("y").alias("mean"), F.median("y").alias("median"), F.stddev_samp("y").alias("std"),
        F.min("y").alias("min"), F.max("y").alias("max"), F.count_if(F.col("y") == 0).alias("zeros"),
        F.count_if(~F.col("observed")).alias("missing_days"))
    return agg.select("codprod", "n_rows", "first_day", "last_day", "mean", "median", "std", "min", "max",
                      "zeros", (F.col("zeros") / F.col("n_rows")).alias("zero_share"), "missing_days")


SERIES_QUALITY_SQL = SERIES_CTES + """
SELECT codprod, count(*) AS n_rows, min(ds) AS first_day, max(ds) AS last_day, avg(y) AS mean,
       median(y) AS median, stddev_samp(y) AS std, min(y) AS min, max(y) AS max,
       count(*) FILTER (WHERE y = 0) AS zeros, (count(*) FILTER (WHERE y = 0))::DOUBLE / count(*) AS zero_share,
       count(*) FILTER (WHERE NOT observed) AS missing_days
FROM series GROUP BY codprod"""


def product_sales_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per product: sold quantity, line value, line count, first and last sale day."""
    lines = load_sales_lines(spark, root, carry=["dtneg"])
    return lines.groupBy("codprod").agg(
        F.sum("qtdneg").alias("quantity"), F.sum("vlrtot").alias("value"), F.count(F.lit(1)).alias("lines"),
        F.to_date(F.min("dtneg")).alias("first_day"), F.to_date(F.max("dtneg")).alias("last_day"))


def forecast_candidates(spark: SparkSession, root: str, n: int = 20, min_days: int = 30) -> DataFrame:
    """Products whose sales span at least ``min_days`` days, the ``n`` with most units sold."""
    totals = product_sales_totals(spark, root).filter(
        F.datediff("last_day", "first_day") >= min_days)
    top = top_n(totals, [F.col("quantity").desc(), F.col("codprod").asc()], n)
    return top.select("rank", "codprod", F.col("quantity").cast("decimal(38,4)").alias("quantity"),
                      F.col("value").cast("decimal(38,2)").alias("value"), "lines", "first_day", "last_day")


FORECAST_CANDIDATES_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + """,
lines AS (SELECT DISTINCT i.*, h.dtneg FROM doc_item i JOIN cur h USING (nunota)
          WHERE h.tipmov = 'V' AND h.statusnota = 'L'),
p AS (SELECT codprod, sum(qtdneg) AS quantity, sum(vlrtot) AS value, count(*) AS lines,
             min(dtneg)::DATE AS first_day, max(dtneg)::DATE AS last_day FROM lines GROUP BY 1
      HAVING datediff('day', min(dtneg)::DATE, max(dtneg)::DATE) >= 30)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY quantity DESC, codprod)::INT AS rank, codprod, quantity, value, lines,
         first_day, last_day FROM p) WHERE rank <= 20"""


# --- model fitting and forecasting ---------------------------------------------------------------

def _document_years(spark: SparkSession, root: str) -> tuple[int, int]:
    """First and last year of all documents (one small aggregate over a single column), so every sale lies between them."""
    row = read_table(spark, root, "doc_header").agg(F.min("dtneg").alias("lo"), F.max("dtneg").alias("hi")).first()
    if row is None or row["lo"] is None:
        today = dt.date(1970, 1, 1)
        return today.year, today.year
    return row["lo"].year, row["hi"].year


def holiday_days(spark: SparkSession, start_year: int, end_year: int) -> dict[int, int]:
    """The holiday calendar as ``{days since 1970-01-01: holiday index}``: about 13 entries per year."""
    epoch = EPOCH.astype(object)
    by_day: dict[int, int] = {}
    # The first holiday (by index) wins when two fall on one day.
    for r in holiday_calendar(spark, start_year, end_year).select("ds", "holiday_idx").collect():
        day = (r["ds"] - epoch).days
        by_day[day] = min(by_day.get(day, r["holiday_idx"]), r["holiday_idx"])
    return by_day


def fit_demand_models(spark: SparkSession, rows: DataFrame, holidays: dict[int, int], use_holidays: bool = True,
                      min_sales_days: int = MIN_SALES_DAYS) -> DataFrame:
    """One parameter row per product row of ``sold_days``; failed fits carry a reason.

    ``sold_days`` has spread the rows over several tasks per core, so they are
    fitted where they lie.  Days without sales are filled in there.
    """
    one_thread_per_worker(spark)
    return (rows.selectExpr(*SOLD, "sales_days")
                .mapInPandas(fit_batches(holidays, use_holidays, min_sales_days), MODEL_SCHEMA))


def save_models(spark: SparkSession, models: DataFrame, path: str | None = None, trained_at: dt.datetime | None = None,
                mode: str = "overwrite") -> DataFrame:
    """Write the parameter table with its training time and return it read back (later steps do not refit)."""
    path = path or work_folder(spark, "demand-models")
    trained_at = trained_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    models.withColumn("trained_at", F.lit(trained_at).cast("timestamp_ntz")).write.mode(mode).parquet(path)
    return spark.read.parquet(path)


def newest_models(saved: DataFrame) -> DataFrame:
    """Each product's successful model that was trained last; failed fits are no models."""
    return latest_version(saved.filter("ok"), ["codprod"], [F.col("trained_at").desc()])


def checked_periods(periods: int) -> int:
    """``periods`` if a model can forecast that many days."""
    if not 0 <= periods <= MAX_PERIODS:
        raise ValueError(f"periods must lie from 0 to {MAX_PERIODS}, not {periods}")
    return int(periods)


def sales_holidays(spark: SparkSession, root: str) -> dict[int, int]:
    """Holidays from the first year with documents to two years after the last.

    That covers every series day and every forecast day (at most a year past a
    series' end), so one small calendar serves both fitting and prediction.
    """
    lo, hi = _document_years(spark, root)
    return holiday_days(spark, lo, hi + 2)


def forecast_from_models(spark: SparkSession, models: DataFrame, horizon: Column | int,
                         holidays: dict[int, int] | None = None) -> DataFrame:
    """Daily forecasts for ``horizon`` days after each successful model's last day.

    ``holidays`` must cover the forecast days; without it the calendar is built
    from the models' date range.
    """
    by_day = holidays
    if by_day is None:
        bounds = models.agg(F.min("first_day").alias("lo"), F.max("last_day").alias("hi")).first()
        if bounds is None or bounds["lo"] is None:
            return spark.createDataFrame([], FORECAST_SCHEMA)
        by_day = holiday_days(spark, bounds["lo"].year, bounds["hi"].year + 2)
    horizon_col = horizon if isinstance(horizon, Column) else F.lit(horizon)
    todo = models.filter(F.col("ok")).withColumn("horizon", horizon_col.cast("int"))
    parts = max(8, 4 * spark.sparkContext.defaultParallelism)
    return todo.repartition(parts, "codprod").mapInPandas(forecast_batches(by_day), FORECAST_SCHEMA)


def demand_models(spark: SparkSession, root: str, models_path: str | None = None,
                  use_holidays: bool = True, holidays: dict[int, int] | None = None, until: dt.date | None = None) -> DataFrame:
    """Fit every product's series, of sales before ``until`` if set, and save the parameter table (failures with a reason)."""
    holidays = sales_holidays(spark, root) if holidays is None else holidays
    fitted = fit_demand_models(spark, sold_days(spark, root, until=until), holidays, use_holidays)
    return save_models(spark, fitted, models_path)


def forecast_failures(models: DataFrame) -> DataFrame:
    """Products that got no model, with the reason."""
    return models.filter(~F.col("ok")).select("codprod", "reason", "n_days", "sales_days")


def demand_forecast(spark: SparkSession, root: str, periods: int = 30, models_path: str | None = None) -> DataFrame:
    """Daily forecast with 80% bounds and weekly effect for ``periods`` days after each product's history.

    The models are fitted anew and saved at ``models_path``; ``forecast_saved_models`` reads them again.
    """
    periods = checked_periods(periods)
    holidays = sales_holidays(spark, root)
    models = demand_models(spark, root, models_path, holidays=holidays)
    return forecast_from_models(spark, models, periods, holidays)


def forecast_saved_models(spark: SparkSession, models_path: str, periods: int = 60) -> DataFrame:
    """Daily forecast from a saved parameter table alone, by each product's newest model; nothing is fitted, no sales are read."""
    return forecast_from_models(spark, newest_models(spark.read.parquet(models_path)), checked_periods(periods))


def forecast_from_saved_models(spark: SparkSession, root: str, periods: int = 60, models_path: str | None = None) -> DataFrame:
    """Forecast every product from the models saved at ``models_path``; without it, models are fitted and saved first."""
    if models_path is None:
        models_path = work_folder(spark, "demand-models")
        demand_models(spark, root, models_path)
    return forecast_saved_models(spark, models_path, periods).drop("weekly")


def model_fits(saved: DataFrame) -> DataFrame:
    """Each product's newest fit: the data it used, and its coefficients or the reason why there are none.

    ``yhat = (trend . [1, t, max(t - c, 0) ...]) * (1 + weekly[weekday] + yearly . [sin, cos] + holidays[holiday])``, with ``t``
    running from 0 on ``first_day`` to 1 on ``last_day`` and the changepoints ``c`` and yearly terms of ``demand_model``.
    """
    fits = latest_version(saved, ["codprod"], [F.col("trained_at").desc()])

    def effect(weekday: Column) -> Column:
        """The weekly terms on a weekday; day 4 after 1970-01-01 was a Monday."""
        terms = [F.element_at("season_coef", k + 1 + part * WEEKLY_ORDER) * wave(weekday + 4, k + 1)
                 for part, wave in enumerate((lambda d, k: F.sin(d * (2 * math.pi * k / 7)), lambda d, k: F.cos(d * (2 * math.pi * k / 7))))
                 for k in range(WEEKLY_ORDER)]
        return sum(terms[1:], terms[0])

    def where_ok(column: Column) -> Column:
        return F.when(F.col("ok"), column)

    return fits.select(
        "codprod", "ok", "reason", F.col("sales_days").cast("bigint").alias("sales_days"), F.col("n_days").cast("bigint").alias("series_days"), "first_day", "last_day",
        where_ok(F.transform("trend_coef", lambda c: c * F.col("scale"))).alias("trend"),
        where_ok(F.transform(F.sequence(F.lit(0), F.lit(6)), effect)).alias("weekly"),
        where_ok(F.slice("season_coef", N_WEEKLY + 1, N_YEARLY)).alias("yearly"),
        where_ok(F.slice("season_coef", N_WEEKLY + N_YEARLY + 1, len(HOLIDAY_NAMES))).alias("holidays"))


def demand_model_fits(spark: SparkSession, root: str, models_path: str | None = None) -> DataFrame:
    """Fit and save every product's model, and list the fits as read back from the saved table."""
    return model_fits(demand_models(spark, root, models_path))


def _forecast(spark: SparkSession, root: str, periods: int, saved_models: str | None) -> DataFrame:
    return forecast_saved_models(spark, saved_models, periods) if saved_models else demand_forecast(spark, root, periods)


def forecast_summary_of(forecast: DataFrame) -> DataFrame:
    """Per product: total, daily mean, summed bounds, and the trend of the last week against the first."""
    asc = Window.partitionBy("codprod").orderBy(F.col("ds").asc())
    desc = Window.partitionBy("codprod").orderBy(F.col("ds").desc())
    ranked = forecast.select("codprod", "ds", "yhat", "yhat_lower", "yhat_upper",
                             F.row_number().over(asc).alias("_first"), F.row_number().over(desc).alias("_last"))
    agg = ranked.groupBy("codprod").agg(
        F.sum("yhat").alias("total"), F.avg("yhat").alias("daily_mean"), F.sum("yhat_lower").alias("lower"),
        F.sum("yhat_upper").alias("upper"), F.count(F.lit(1)).alias("_n"),
        F.avg(F.when(F.col("_first") <= 7, F.col("yhat"))).alias("_first7"),
        F.avg(F.when(F.col("_last") <= 7, F.col("yhat"))).alias("_last7"))
    change = F.when(F.col("_first7") == 0, F.lit(0.0)).otherwise(
        100 * (F.col("_last7") - F.col("_first7")) / F.col("_first7"))
    out = agg.withColumn("change_pct", change)
    trend = (F.when(F.col("_n") < 2, F.lit(None).cast("string"))
              .when(F.col("change_pct") > 5, F.lit("up")).when(F.col("change_pct") < -5, F.lit("down"))
              .otherwise(F.lit("stable")))
    return out.select("codprod", "total", "daily_mean", "lower", "upper", "change_pct", trend.alias("trend"))


def forecast_summary(spark: SparkSession, root: str, periods: int = 30, saved_models: str | None = None) -> DataFrame:
    """Forecast summary per product for the next ``periods`` days; from ``saved_models`` if given, else from new fits."""
    return forecast_summary_of(_forecast(spark, root, periods, saved_models))


def weekly_profile_of(forecast: DataFrame) -> DataFrame:
    """Mean weekly effect per weekday (1 = Monday) with the product's best and worst weekday."""
    per_day = (forecast.groupBy("codprod", iso_weekday(F.col("ds")).alias("weekday"))
                       .agg(F.round(F.avg("weekly"), 3).alias("effect")))
    whole = Window.partitionBy("codprod")
    best = F.max(F.struct(F.col("effect").alias("e"), (-F.col("weekday")).alias("w"))).over(whole)
    worst = F.min(F.struct(F.col("effect").alias("e"), F.col("weekday").alias("w"))).over(whole)
    return per_day.select("codprod", "weekday", "effect",
                          (-best.getField("w")).cast("int").alias("best"),
                          worst.getField("w").cast("int").alias("worst"))


def weekly_seasonality_profile(spark: SparkSession, root: str, periods: int = 30, saved_models: str | None = None) -> DataFrame:
    """Weekly effect by weekday per forecast product; from ``saved_models`` if given, else from new fits."""
    return weekly_profile_of(_forecast(spark, root, periods, saved_models))


def peaks_of(forecast: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` highest forecast days per product, ties by earlier day."""
    w = Window.partitionBy("codprod").orderBy(F.col("yhat").desc(), F.col("ds").asc())
    return (forecast.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
                    .select("codprod", "rank", "ds", "yhat", iso_weekday(F.col("ds")).alias("weekday")))


def forecast_peaks(spark: SparkSession, root: str, n: int = 5, periods: int = 30, saved_models: str | None = None) -> DataFrame:
    """Highest forecast days per product; from ``saved_models`` if given, else from new fits."""
    return peaks_of(_forecast(spark, root, periods, saved_models), n)


# --- accuracy ------------------------------------------------------------------------------------

def accuracy_metrics(df: DataFrame, keys: list[str], actual: str = "actual", predicted: str = "predicted",
                     digits: int = 4) -> DataFrame:
    """MAPE over non-zero actuals (0 if none), MAE, RMSE and R squared (0 for constant actuals) per key."""
    a, p = F.col(actual).cast("double"), F.col(predicted).cast("double")
    err = a - p
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(a != 0, F.abs(err) / F.abs(a))).alias("_ape"),
        F.avg(F.abs(err)).alias("_mae"), F.avg(err * err).alias("_mse"),
        F.sum(err * err).alias("_sse"), (F.var_pop(a) * F.count(F.lit(1))).alias("_sst"))
    r2 = F.when(F.col("_sst") == 0, F.lit(0.0)).otherwise(1 - F.col("_sse") / F.col("_sst"))
    return agg.select(*keys, "n",
                      F.bround(F.coalesce(100 * F.col("_ape"), F.lit(0.0)), digits).alias("mape"),
                      F.bround("_mae", digits).alias("mae"), F.bround(F.sqrt("_mse"), digits).alias("rmse"),
                      F.bround(r2, digits).alias("r2"))


def forecast_accuracy_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Error metrics of the same-weekday-last-week prediction against each series, compared within the product's array."""
    later = F.greatest(F.size("y") - 7, F.lit(0))
    pairs = product_series(spark, root).select("codprod", F.explode(F.arrays_zip(
        F.slice("y", 8, later).alias("actual"), F.slice("y", 1, later).alias("predicted"))).alias("_p"))
    return accuracy_metrics(pairs.select("codprod", "_p.actual", "_p.predicted"), ["codprod"])


FORECAST_ACCURACY_METRICS_SQL = SERIES_CTES + """,
pairs AS (SELECT a.codprod, a.y AS a, p.y AS p FROM series a JOIN series p
          ON p.codprod = a.codprod AND p.ds = a.ds - INTERVAL 7 DAY),
m AS (SELECT codprod, count(*) AS n, avg(CASE WHEN a <> 0 THEN abs(a - p) / abs(a) END) AS ape,
             avg(abs(a - p)) AS mae, avg((a - p) * (a - p)) AS mse, sum((a - p) * (a - p)) AS sse,
             var_pop(a) * count(*) AS sst FROM pairs GROUP BY 1)
SELECT codprod, n, round_even(coalesce(100 * ape, 0), 4) AS mape, round_even(mae, 4) AS mae,
       round_even(sqrt(mse), 4) AS rmse,
       round_even(CASE WHEN sst = 0 THEN 0 ELSE 1 - sse / sst END, 4) AS r2
FROM m"""


def forecast_backtest(spark: SparkSession, root: str, min_days: int = 30, train_share: float = 0.8) -> DataFrame:
    """Refit on the first ``int(0.8 n)`` series days (no holiday effects) and score the held-out rest, product by product."""
    one_thread_per_worker(spark)
    rows = sold_days(spark, root).filter(F.element_at("sold.i", -1) + 1 >= min_days).selectExpr(*SOLD)
    scored = rows.mapInPandas(backtest_batches(train_share), BACKTEST_SCHEMA)
    return scored.withColumns({c: F.bround(c, 4) for c in ("mape", "mae", "rmse", "r2")})


def category_forecast_portfolio(spark: SparkSession, root: str, group: str = "FREIOS", top: int = 10,
                                periods: int = 30, models_path: str | None = None) -> DataFrame:
    """Forecast a product group's best sellers and total the group's expected demand."""
    products = read_table(spark, root, "product").filter(
        F.upper(F.regexp_replace("descrgrupoprod", r"^\s+|\s+$", "")) == group.strip().upper()).select("codprod")
    sold = product_sales_totals(spark, root).join(products, "codprod", "left_semi")
    # The chosen keys are at most ``top`` numbers; as a literal list they filter every later scan.
    keys = [r["codprod"] for r in
            sold.orderBy(F.col("quantity").desc(), F.col("codprod").asc()).limit(top).select("codprod").collect()]
    chosen = spark.createDataFrame([(k,) for k in keys], "codprod bigint")
    holidays = sales_holidays(spark, root)
    series = sold_days(spark, root, products=keys)
    models = save_models(spark, fit_demand_models(spark, series, holidays), models_path)
    periods = checked_periods(periods)
    totals = forecast_from_models(spark, models, periods, holidays).groupBy("codprod").agg(F.sum("yhat").alias("_total"))
    per_product = (chosen.join(models.select("codprod", "ok"), "codprod", "left").join(totals, "codprod", "left")
                         .select("codprod", F.coalesce("ok", F.lit(False)).alias("ok"),
                                 F.when(F.col("ok"), F.coalesce("_total", F.lit(0.0))).alias("forecast_total")))
    summary = per_product.agg(F.sum("forecast_total").alias("group_total"),
                              F.count_if(F.col("ok")).alias("successes"),
                              F.count_if(~F.col("ok")).alias("failures"))
    return with_totals(per_product, summary)


# --- model registry ------------------------------------------------------------------------------

def _read_registry(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def refresh_model_registry(spark: SparkSession, root: str, registry: str, force: bool = False,
                           trained_at: dt.datetime | None = None) -> DataFrame:
    """Train models only for products without one (all when ``force``), append them, and list the newest.

    A failed fit is no model, so its product is tried again.  Returns one row per product: its newest fit's status and
    training time, and whether it was trained in this refresh or reused.
    """
    trained_at = trained_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    series = sold_days(spark, root)
    existing = _read_registry(spark, registry)
    if existing is not None and not force:
        series = series.join(existing.filter("ok").select("codprod").distinct(), "codprod", "left_anti")
    saved = save_models(spark, fit_demand_models(spark, series, sales_holidays(spark, root)), registry, trained_at, mode="append")
    latest = (saved.groupBy("codprod")
              .agg(F.max_by(F.struct("ok", "reason", "n_days", "sales_days", "trained_at"), "trained_at").alias("m"),
                   F.count(F.lit(1)).alias("versions")))
    return latest.select("codprod", "m.ok", "m.reason", "m.n_days", "m.sales_days", "m.trained_at", "versions",
                         (F.col("m.trained_at") == F.lit(trained_at).cast("timestamp_ntz")).alias("trained_now"))


def model_registry_refresh(spark: SparkSession, root: str, registry: str | None = None,
                           force: bool = False) -> DataFrame:
    """Refresh the demand model registry (a fresh one under the checkpoint folder unless given)."""
    return refresh_model_registry(spark, root, registry or work_folder(spark, "model-registry"), force)


def demand_forecast_failures(spark: SparkSession, root: str, models_path: str | None = None) -> DataFrame:
    """Products that got no demand model when every product was fitted, with the reason."""
    return forecast_failures(demand_models(spark, root, models_path))


# --- forecasts at work ---------------------------------------------------------------------------

def forecast_monitoring(spark: SparkSession, root: str, cut: dt.date = dt.date(2026, 1, 1), as_of: dt.date = AS_OF, target: float = 25.0,
                        models_path: str | None = None) -> DataFrame:
    """Saved forecasts against the sales that followed, from ``cut`` to the day before ``as_of``; one row per product.

    The models know sales before ``cut`` only.  Products whose model doesn't reach all the days are left out; the others are
    on target if their mean percentage error is below ``target``.
    """
    models_path = models_path or work_folder(spark, "demand-models")
    demand_models(spark, root, models_path, until=cut)
    last = as_of - dt.timedelta(days=1)
    models = newest_models(spark.read.parquet(models_path)).filter(F.datediff(F.lit(last), "last_day") <= MAX_PERIODS)
    forecast = forecast_from_models(spark, models, F.datediff(F.lit(last), "last_day")).filter(F.col("ds") >= F.lit(cut))
    sold = (load_sales_lines(spark, root, carry=["dtneg"]).filter((F.col("dtneg") >= F.lit(cut)) & (F.col("dtneg") < F.lit(as_of)))
            .groupBy("codprod", F.to_date("dtneg").alias("ds")).agg(F.sum("qtdneg").alias("sold")))
    days = forecast.join(sold, ["codprod", "ds"], "left").withColumn("sold", F.coalesce("sold", F.lit(0))).withColumn("actual", F.col("sold").cast("double"))
    inside = F.col("actual").between(F.col("yhat_lower"), F.col("yhat_upper"))
    totals = days.groupBy("codprod").agg(
        F.sum("sold").cast("decimal(38,4)").alias("actual_total"), F.count_if(F.col("sold") != 0).alias("sales_days"), F.sum("yhat").alias("forecast_total"),
        (100.0 * F.count_if(inside) / F.count(F.lit(1))).alias("coverage_pct"))
    errors = accuracy_metrics(days.withColumn("predicted", F.col("yhat")), ["codprod"]).select("codprod", "mape", "mae")
    return totals.join(errors, "codprod").select(
        "codprod", "actual_total", "sales_days", "forecast_total", "mape", "mae", "coverage_pct",
        F.when(F.col("sales_days") > 0, F.col("mape") < target).alias("on_target"))


def shortages(demand: DataFrame, available: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per product: demand, stock, arrivals, the greatest gap between them at any day's end, and the first day with one.

    ``demand`` and ``arrivals`` have ``codprod, ds`` and a ``quantity`` per day, ``available`` one per product.  Every product of
    ``demand`` has a row.
    """
    days = demand.withColumnRenamed("quantity", "wanted").join(arrivals.withColumnRenamed("quantity", "arriving"), ["codprod", "ds"], "left")
    so_far = Window.partitionBy("codprod").orderBy("ds")
    stocked = days.join(available, "codprod", "left").withColumn("quantity", F.coalesce("quantity", F.lit(0)))
    gap = F.sum("wanted").over(so_far) - F.col("quantity").cast("double") - F.sum(F.coalesce("arriving", F.lit(0))).over(so_far).cast("double")
    return stocked.withColumn("gap", gap).groupBy("codprod").agg(
        F.sum("wanted").alias("demand"), F.first("quantity").cast("decimal(38,4)").alias("available"),
        F.coalesce(F.sum("arriving"), F.lit(0)).cast("decimal(38,4)").alias("incoming"),
        F.greatest(F.max("gap"), F.lit(0.0)).alias("missing"), F.min(F.when(F.col("gap") > 0, F.col("ds"))).alias("short_on"))


def replenishment_plan(spark: SparkSession, root: str, as_of: dt.date = AS_OF, days: int = 7, models_path: str | None = None) -> DataFrame:
    """Products' forecast demand over the coming ``days`` against free stock and purchases due, from saved models.

    Models are fitted and saved first if ``models_path`` isn't given.  Overdue purchases count as arriving on ``as_of``, those
    without a date never.  Products whose model doesn't reach every day are left out.
    """
    if models_path is None:
        models_path = work_folder(spark, "demand-models")
        demand_models(spark, root, models_path)
    last = as_of + dt.timedelta(days=days - 1)
    reach = F.datediff(F.lit(last), "last_day")
    models = newest_models(spark.read.parquet(models_path)).filter((reach <= MAX_PERIODS) & (F.col("last_day") < F.lit(as_of)))
    demand = forecast_from_models(spark, models, reach).filter(F.col("ds") >= F.lit(as_of)).select(
        "codprod", "ds", F.greatest("yhat", F.lit(0.0)).alias("quantity"))
    stock = read_table(spark, root, "stock").groupBy("codprod").agg(
        F.sum(F.coalesce("estoque", F.lit(0)) - F.coalesce("reservado", F.lit(0))).alias("quantity"))
    due = open_order_lines(spark, root, carry=("dtprevent",)).filter(F.to_date("dtprevent") <= F.lit(last))
    arrivals = due.groupBy("codprod", F.greatest(F.to_date("dtprevent"), F.lit(as_of)).alias("ds")).agg(F.sum("open_qty").alias("quantity"))
    return shortages(demand, stock, arrivals)
