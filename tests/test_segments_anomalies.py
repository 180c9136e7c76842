"""Segmentation and anomaly detection: laws that hold whatever the random choices."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from partsflow.operators.isolation_forest import average_path_length, build_tree, Forest
from partsflow.plans import anomalies, segments


def test_average_path_length():
    assert list(average_path_length([0, 1, 2])) == [0.0, 0.0, 1.0]
    assert average_path_length([256])[0] == pytest.approx(2 * (np.log(255) + 0.5772156649) - 2 * 255 / 256)


def _planted(spark, n=2000, outliers=20):
    rng = np.random.default_rng(0)
    rows = [(i, 1, float(a), float(b)) for i, (a, b) in enumerate(rng.normal(0, 1, size=(n, 2)))]
    rows += [(n + j, 1, 12.0 + j, -12.0) for j in range(outliers)]  # made-up extreme points
    return spark.createDataFrame(rows, "nunota long, sequencia int, f1 double, f2 double")


def test_isolation_forest_flags_planted_points(spark, tmp_path):
    df = _planted(spark)
    nodes, m = anomalies.fit_isolation_forest(spark, df, ["nunota", "sequencia"], ["f1", "f2"],
                                              model_path=str(tmp_path / "trees"))
    assert m == 256 and nodes.select("tree").distinct().count() == 100
    scored = anomalies.score_isolation_forest(spark, df, ["nunota", "sequencia"], ["f1", "f2"], nodes, m)
    rate = scored.agg(F.avg(F.col("is_anomaly").cast("double"))).first()[0]
    assert 0.04 <= rate <= 0.06
    planted = scored.filter(F.col("nunota") >= 2000)
    assert planted.filter("is_anomaly").count() == 20


def test_tree_isolates_each_point_within_the_depth_limit():
    x = np.random.default_rng(1).normal(size=(64, 3))
    nodes = build_tree(0, x)
    leaves = [n for n in nodes if n[2] == -1]
    assert sum(n[6] for n in leaves) == 64 and max(n[7] for n in nodes) <= 6
    import pandas as pd
    forest = Forest(pd.DataFrame(nodes, columns=["tree", "node", "feature", "threshold", "left", "right", "size",
                                                 "depth"]), 64)
    s = forest.scores(x)
    assert np.all((s > 0) & (s < 1))


def test_anomaly_summary_has_every_severity(spark):
    rows = [(1, 1, -0.9, True), (1, 2, -0.7, True), (2, 1, -0.1, True), (3, 1, 0.2, False)]
    scored = spark.createDataFrame(rows, "nunota long, sequencia int, score double, is_anomaly boolean")
    out = {r["severity"]: r for r in anomalies.anomaly_summary_of(spark, scored).collect()}
    assert {k: v["n"] for k, v in out.items()} == {"critical": 1, "high": 1, "medium": 0, "low": 1}
    assert out["low"]["anomalies"] == 3 and out["low"]["total"] == 4 and out["low"]["rate_pct"] == 75.0
    assert out["low"]["min_score"] == -0.9


def test_alerts_rank_the_worst_first(spark):
    rows = [(5, 1, -0.9, True), (4, 1, -0.9, True), (2, 1, -0.5, True), (3, 1, -0.1, True)]
    scored = spark.createDataFrame([(*r, 1.0, 2.0, 3.0, 0.0) for r in rows],
                                   "nunota long, sequencia int, score double, is_anomaly boolean, vlrnota double, "
                                   "qtdneg double, vlrunit double, vlrdesc double")
    assert [r["nunota"] for r in anomalies.anomaly_alerts_of(scored).orderBy("rank").collect()] == [4, 5, 2, 3]
    out = anomalies.anomaly_alerts_of(scored, "medium", 10).orderBy("rank").collect()
    assert [r["nunota"] for r in out] == [4, 5, 2]
    assert out[0]["title"] == "Documento 4" and out[0]["severity"] == "critical" and out[0]["description"]


def test_customer_segments_laws(spark, medium):
    rfm = segments.customer_rfm(spark, medium)
    seg = segments.customer_segments_of(spark, rfm)
    assert seg.count() == rfm.count() == seg.select("codparc").distinct().count()
    means = {r["segment"]: r["m"] for r in seg.groupBy("segment").agg(F.avg("monetary").alias("m")).collect()}
    assert max(means, key=means.get) == "VIP"
    again = segments.customer_segments_of(spark, rfm.repartition(3).orderBy(F.rand(7)))
    a = {r["codparc"]: r["segment"] for r in seg.collect()}
    b = {r["codparc"]: r["segment"] for r in again.collect()}
    assert a == b


def test_product_profiles_on_fixed_rows(spark):
    rows = [(1, 10.0, 500.0, 10.0, "Estrela"), (2, 5.0, 300.0, 20.0, "Estrela"), (3, 1.0, 150.0, 5.0, "Abacaxi"),
            (4, 1.0, 50.0, 5.0, "Abacaxi")]
    df = spark.createDataFrame(rows, "codprod long, volume double, revenue double, margin double, segment string") \
        .withColumn("volume", F.col("volume").cast("decimal(38,4)")) \
        .withColumn("revenue", F.col("revenue").cast("decimal(38,2)"))
    out = {r["segment"]: r for r in segments.product_profiles_of(df).collect()}
    assert out["Estrela"]["top5"] == [1, 2] and out["Abacaxi"]["top5"] == [3, 4]
    assert (out["Estrela"]["abc_a"], out["Estrela"]["abc_b"]) == (2, 0)
    assert (out["Abacaxi"]["abc_a"], out["Abacaxi"]["abc_b"], out["Abacaxi"]["abc_c"]) == (0, 1, 1)
    assert out["Estrela"]["revenue_pct"] == pytest.approx(80.0)


def test_new_lines_are_judged_by_the_saved_model(spark, tmp_path):
    """Made-up lines: ordinary new ones are all fine, whatever their number; one that equals a training line gets its score."""
    rng = np.random.default_rng(5)
    columns = "nunota long, sequencia int, vlrnota double, qtdneg double, vlrunit double, vlrdesc double"
    known = [(i, 1, *map(float, r)) for i, r in enumerate(rng.normal(50, 5, size=(1500, 4)))]
    path = str(tmp_path / "model")
    anomalies.save_anomaly_model(spark, spark.createDataFrame(known, columns), path)

    def scores(rows):
        return {r["nunota"]: r["score"] for r in anomalies.score_with_saved_model(spark, spark.createDataFrame(rows, columns), path).collect()}

    trained = scores(known)
    assert 0.04 < np.mean([s < 0 for s in trained.values()]) < 0.06
    ordinary = [(5000 + i, 1, *known[i][2:]) for i in trained if trained[i] > 0.02][:100]
    strange = [(9000, 1, 500.0, -40.0, 900.0, 70.0)]
    together = scores(ordinary + strange)
    assert all(together[n] > 0 for n, *_ in ordinary) and together[9000] < 0
    assert together[ordinary[7][0]] == trained[ordinary[7][0] - 5000] == scores([ordinary[7]])[ordinary[7][0]]
