"""The national holiday calendar, generated with Spark from a range of years.

Eight fixed dates plus the Easter-based ones (Good Friday, Easter, the two
Carnival days and Corpus Christi).  Easter uses the anonymous Gregorian
algorithm (Meeus/Jones/Butcher), written as integer column arithmetic, so the
calendar is a tiny table of about 13 rows per year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.operators.demand_model import HOLIDAY_NAMES

# Fixed-date holidays: (month, day, name).
FIXED_HOLIDAYS = (
    (1, 1, "Ano Novo"),
    (4, 21, "Tiradentes"),
    (5, 1, "Dia do Trabalho"),
    (9, 7, "Independencia do Brasil"),
    (10, 12, "Nossa Senhora Aparecida"),
    (11, 2, "Finados"),
    (11, 15, "Proclamacao da Republica"),
    (12, 25, "Natal"),
)

# Holidays placed relative to Easter Sunday: (offset in days, name).
EASTER_HOLIDAYS = (
    (-2, "Sexta-Feira Santa"),
    (0, "Pascoa"),
    (-48, "Segunda de Carnaval"),
    (-47, "Terca de Carnaval"),
    (60, "Corpus Christi"),
)


def with_easter_sunday(years: DataFrame, year: str = "year", out: str = "easter") -> DataFrame:
    """Add the Gregorian Easter Sunday of the integer column ``year`` as the date column ``out``.

    Each intermediate term is its own column, computed once: written as one
    nested expression, the terms that are used several times would be copied
    into every place that refers to them.
    """
    y = F.col(year)
    steps = (
        ("_a", y % 19), ("_b", F.floor(y / 100)), ("_c", y % 100),
        ("_d", F.floor(F.col("_b") / 4)), ("_e", F.col("_b") % 4), ("_f", F.floor((F.col("_b") + 8) / 25)),
        ("_g", F.floor((F.col("_b") - F.col("_f") + 1) / 3)),
        ("_h", (19 * F.col("_a") + F.col("_b") - F.col("_d") - F.col("_g") + 15) % 30),
        ("_i", F.floor(F.col("_c") / 4)), ("_k", F.col("_c") % 4),
        ("_l", (32 + 2 * F.col("_e") + 2 * F.col("_i") - F.col("_h") - F.col("_k")) % 7),
        ("_m", F.floor((F.col("_a") + 11 * F.col("_h") + 22 * F.col("_l")) / 451)),
        ("_n", F.col("_h") + F.col("_l") - 7 * F.col("_m") + 114),
    )
    for name, expr in steps:
        years = years.withColumn(name, expr)
    easter = F.make_date(y.cast("int"), F.floor(F.col("_n") / 31).cast("int"), (F.col("_n") % 31 + 1).cast("int"))
    return years.withColumn(out, easter).drop(*[name for name, _ in steps])


def holiday_calendar(spark: SparkSession, start_year: int, end_year: int, carnival: bool = True,
                     easter: bool = True, corpus_christi: bool = True) -> DataFrame:
    """One row per holiday date: ``ds``, ``holiday`` name and its feature ``holiday_idx``."""
    years = spark.range(start_year, end_year + 1).select(F.col("id").cast("int").alias("year"))
    wanted = [(o, nm) for o, nm in EASTER_HOLIDAYS
              if (nm in ("Sexta-Feira Santa", "Pascoa") and easter)
              or (nm.endswith("Carnaval") and carnival) or (nm == "Corpus Christi" and corpus_christi)]
    fixed = F.array(*[F.struct(F.make_date(F.col("year"), F.lit(mo), F.lit(dy)).alias("ds"),
                               F.lit(nm).alias("holiday")) for mo, dy, nm in FIXED_HOLIDAYS])
    moving = F.array(*[F.struct(F.date_add(F.col("easter"), off).alias("ds"),
                                F.lit(nm).alias("holiday")) for off, nm in wanted])
    rows = with_easter_sunday(years).select(F.explode(F.concat(fixed, moving)).alias("h")).select("h.*")
    index = F.create_map(*[x for i, nm in enumerate(HOLIDAY_NAMES) for x in (F.lit(nm), F.lit(i))])
    return rows.withColumn("holiday_idx", index[F.col("holiday")].cast("int"))
