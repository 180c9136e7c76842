"""Anomalous sales lines: isolation-forest scores, a severity summary and alert rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsflow.operators.filters import optional_filters
from partsflow.operators.isolation_forest import NODE_SCHEMA, Forest, build_groups, score_batches
from partsflow.operators.ranking import top_n
from partsflow.operators.totals import with_totals
from partsflow.plans.common import load_sales_lines
from partsflow.session import stage, work_folder

SALES_FEATURES = ["vlrnota", "qtdneg", "vlrunit", "vlrdesc"]
LINE_KEYS = ["nunota", "sequencia"]

# Severity cut-offs on the decision value: below each bound, that severity.
SEVERITY_CUTS = (("critical", -0.8), ("high", -0.6), ("medium", -0.4))
SEVERITY_ORDER = ("low", "medium", "high", "critical")


def sales_line_features(spark: SparkSession, root: str, since: dt.date | None = None, until: dt.date | None = None) -> DataFrame:
    """Distinct confirmed sales lines with header value, quantity, unit price and discount (null as 0).

    ``since`` and ``until`` bound the business date; the end is left out.
    """
    lines = optional_filters(load_sales_lines(spark, root, carry=["vlrnota", "dtneg"]), ranges={"dtneg": (since, None)}, below={"dtneg": until})
    return lines.select(*LINE_KEYS, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                      for c in SALES_FEATURES])


def fit_isolation_forest(spark: SparkSession, df: DataFrame, keys: list[str], features: list[str],
                         trees: int = 100, max_samples: int = 256, seed: int = 42,
                         model_path: str | None = None) -> tuple[DataFrame, int]:
    """Build the forest; returns the saved node table and the per-tree sample size."""
    n = df.count()
    m = max(1, min(max_samples, n))
    rate = min(1.0, (3.0 * m + 50.0) / max(n, 1))

    def draw(t):
        """A uniform number in [0, 1) from the row's key and the tree number."""
        return (F.xxhash64(*[F.col(k) for k in keys], F.lit(seed), t)
                .bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2 ** 63)))

    picks = F.filter(F.transform(F.sequence(F.lit(0), F.lit(trees - 1)),
                                 lambda t: F.struct(t.alias("tree"), draw(t).alias("u"))),
                     lambda s: s["u"] < rate)
    pairs = df.select(*features, F.explode(picks).alias("p")).select(*features, "p.tree", "p.u")
    per_tree = Window.partitionBy("tree").orderBy("u")
    sample = pairs.withColumn("_r", F.row_number().over(per_tree)).filter(F.col("_r") <= m)
    nodes = sample.groupBy("tree").applyInPandas(build_groups(features, seed), NODE_SCHEMA)
    path = model_path or work_folder(spark, "isolation-forest")
    nodes.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), m


def raw_scores(spark: SparkSession, df: DataFrame, keys: list[str], features: list[str], nodes: DataFrame, sample_size: int) -> DataFrame:
    """``keys`` plus ``raw_score``, the forest's score before any cut-off; lower is more isolated.

    The node table is bounded by trees times ``2 * sample_size`` rows, so it
    is gathered and shipped to the scoring tasks whole.
    """
    forest = Forest(nodes.toPandas(), sample_size)
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in df.select(*keys).schema] +
                       ["raw_score double"])
    return df.select(*dict.fromkeys([*keys, *features])).mapInPandas(score_batches(forest, features, keys), schema)


def cut_off(raw: DataFrame, contamination: float) -> DataFrame:
    """One row with the raw score below which a share ``contamination`` of the rows lie."""
    return raw.agg(F.percentile_approx("raw_score", contamination, 1_000_000).alias("cutoff"))


def decided(raw: DataFrame, cutoff) -> DataFrame:
    """Rows with ``score``, the distance to the cut-off, and ``is_anomaly`` where it is negative."""
    score = F.col("raw_score") - cutoff
    return raw.withColumns({"score": score, "is_anomaly": score < 0}).drop("raw_score")


def score_isolation_forest(spark: SparkSession, df: DataFrame, keys: list[str], features: list[str],
                           nodes: DataFrame, sample_size: int, contamination: float = 0.05) -> DataFrame:
    """``keys`` plus ``score`` and ``is_anomaly`` of the rows that the forest was trained on; a share ``contamination`` is flagged."""
    raw = stage(spark, raw_scores(spark, df, keys, features, nodes, sample_size), "anomaly-scores")
    return decided(raw, cut_off(raw, contamination).scalar())


def scored_sales_lines(spark: SparkSession, root: str, trees: int = 100, contamination: float = 0.05, model_path: str | None = None) -> DataFrame:
    """Every confirmed sales line with its four features, ``score`` and ``is_anomaly``."""
    lines = stage(spark, sales_line_features(spark, root), "anomaly-features")
    nodes, m = fit_isolation_forest(spark, lines, LINE_KEYS, SALES_FEATURES, trees, model_path=model_path)
    return score_isolation_forest(spark, lines, LINE_KEYS + SALES_FEATURES, SALES_FEATURES, nodes, m, contamination)


def sales_anomaly_scores(spark: SparkSession, root: str, trees: int = 100, contamination: float = 0.05,
                         model_path: str | None = None) -> DataFrame:
    """Isolation-forest decision value per confirmed sales line; the most isolated 5% are flagged."""
    return scored_sales_lines(spark, root, trees, contamination, model_path).drop(*SALES_FEATURES)


# --- judging new lines by a saved model ----------------------------------------------------------

def save_anomaly_model(spark: SparkSession, lines: DataFrame, path: str, trees: int = 100, contamination: float = 0.05) -> None:
    """Train on ``lines`` (keys and features) and save the trees and the cut-off under ``path``.

    Split points are values of the features themselves, so the trees also hold each feature's scale.
    """
    lines = stage(spark, lines, "anomaly-features")
    nodes, m = fit_isolation_forest(spark, lines, LINE_KEYS, SALES_FEATURES, trees, model_path=f"{path}/trees")
    cutoff = cut_off(raw_scores(spark, lines, LINE_KEYS, SALES_FEATURES, nodes, m), contamination)
    cutoff.withColumn("sample_size", F.lit(m)).write.mode("overwrite").parquet(f"{path}/cutoff")


def score_with_saved_model(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """``score`` and ``is_anomaly`` of ``lines`` by the model saved under ``path``.

    A line's score depends on its features and the model only, so any share of new lines can be flagged, or none.
    """
    model = spark.read.parquet(f"{path}/cutoff").first()
    raw = raw_scores(spark, lines, LINE_KEYS, SALES_FEATURES, spark.read.parquet(f"{path}/trees"), model["sample_size"])
    return decided(raw, F.lit(model["cutoff"]))


def new_sales_anomalies(spark: SparkSession, root: str, cut: dt.date = dt.date(2025, 12, 1), model_path: str | None = None) -> DataFrame:
    """Train on the sales lines before ``cut``, save the model, and judge the lines since then by the saved model alone."""
    path = model_path or work_folder(spark, "anomaly-model")
    save_anomaly_model(spark, sales_line_features(spark, root, until=cut), path)
    return score_with_saved_model(spark, sales_line_features(spark, root, since=cut), path)


def severity(score: str = "score", cuts=SEVERITY_CUTS):
    out = None
    for name, bound in cuts:
        out = (F.when(F.col(score) < bound, F.lit(name)) if out is None
               else out.when(F.col(score) < bound, F.lit(name)))
    return out.otherwise(F.lit("low"))


def anomaly_summary_of(spark: SparkSession, scored: DataFrame, cuts=SEVERITY_CUTS) -> DataFrame:
    """One row per severity: anomalies of that severity, plus overall anomalies, rows, rate and lowest score."""
    totals = scored.agg(F.count_if("is_anomaly").alias("anomalies"), F.count(F.lit(1)).alias("total"),
                        F.min(F.when(F.col("is_anomaly"), F.col("score"))).alias("min_score"))
    per = scored.filter("is_anomaly").groupBy(severity(cuts=cuts).alias("severity")).agg(
        F.count(F.lit(1)).alias("n"))
    levels = spark.createDataFrame([(s,) for s in reversed(SEVERITY_ORDER)], "severity string")
    return (with_totals(levels.join(per, "severity", "left"), totals)
                  .select("severity", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "anomalies", "total",
                          F.coalesce(F.try_divide(100 * F.col("anomalies"), F.col("total")), F.lit(0.0))
                           .cast("double").alias("rate_pct"), "min_score"))


def anomaly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Severity summary of the scored sales lines."""
    return anomaly_summary_of(spark, sales_anomaly_scores(spark, root))


ACTIONS = {
    "critical": "Bloquear o documento e revisar imediatamente valores, quantidades e descontos",
    "high": "Revisar o documento com o vendedor responsavel nas proximas horas",
    "medium": "Conferir o documento na rotina diaria de auditoria",
    "low": "Acompanhar; nenhuma acao imediata",
}


def anomaly_alerts_of(scored: DataFrame, min_severity: str = "low", n: int = 10, cuts=SEVERITY_CUTS) -> DataFrame:
    """The ``n`` lowest-scoring anomalies at or above ``min_severity`` as alert rows.

    ``scored`` has the features too, so lines that share document and number keep their own figures.
    """
    level = F.create_map(*[x for i, s in enumerate(SEVERITY_ORDER) for x in (F.lit(s), F.lit(i))])
    alerts = (scored.filter("is_anomaly").withColumn("severity", severity(cuts=cuts))
                    .filter(level[F.col("severity")] >= SEVERITY_ORDER.index(min_severity)))
    ranked = top_n(alerts, [F.col(c).asc() for c in ("score", *LINE_KEYS, *SALES_FEATURES)], n)
    description = F.concat_ws(" | ", *[F.format_string(f"{c}: %.2f", F.col(c)) for c in SALES_FEATURES],
                              F.format_string("score: %.4f", F.col("score")))
    action = F.create_map(*[x for s, a in ACTIONS.items() for x in (F.lit(s), F.lit(a))])[F.col("severity")]
    return ranked.select("rank", *LINE_KEYS, "score", "severity",
                         F.concat(F.lit("Documento "), F.col("nunota").cast("string")).alias("title"),
                         description.alias("description"), action.alias("action"))


def anomaly_alerts(spark: SparkSession, root: str, min_severity: str = "low", n: int = 10) -> DataFrame:
    """Alert rows for the worst anomalous sales lines; all severities count by default."""
    return anomaly_alerts_of(scored_sales_lines(spark, root), min_severity, n)
