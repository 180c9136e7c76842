"""Customer and product segmentation: RFM, product metrics, k-means segments and their profiles.

Clustering uses MLlib's ``KMeans`` on standardised features.  MLlib has no
restart option, so the fit is repeated with ten seeds and the lowest training
cost wins.  K-means initialisation samples per partition, so the feature table
is written once with a fixed partitioning and sort; the result then depends
only on the data.  Segment names come from cluster statistics, never from
cluster numbers.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsflow.operators.ranking import abc_classes
from partsflow.operators.totals import with_totals
from partsflow.plans.common import SALES_CTES, load_sales_documents, load_sales_lines
from partsflow.session import stage
from partsflow.sources.tables import read_table

CUSTOMER_SEGMENT_NAMES = ("VIP", "Regular", "Esporadico", "Inativo")
PRODUCT_SEGMENT_NAMES = ("Estrela", "Vaca Leiteira", "Abacaxi")


def customer_rfm(spark: SparkSession, root: str, reference_date=None) -> DataFrame:
    """Recency (days), frequency (documents) and monetary value (header value once per document)."""
    docs = load_sales_documents(spark, root)
    ref = F.to_date(F.lit(reference_date)) if reference_date is not None else \
        F.to_date(docs.agg(F.max("dtneg")).scalar())
    per = docs.groupBy("codparc").agg(F.max("dtneg").alias("_last"), F.count(F.lit(1)).alias("frequency"),
                                      F.sum("vlrnota").cast("decimal(28,2)").alias("monetary"))
    return (per.filter(F.col("monetary") > 0)
               .select("codparc", F.datediff(ref, F.to_date("_last")).cast("int").alias("recency_days"),
                       "frequency", "monetary"))


CUSTOMER_RFM_SQL = SALES_CTES + """
SELECT codparc, datediff('day', max(dtneg)::DATE, (SELECT max(dtneg) FROM sales_docs)::DATE)::INT AS recency_days,
       count(*) AS frequency, sum(vlrnota)::DECIMAL(28,2) AS monetary
FROM sales_docs GROUP BY codparc HAVING sum(vlrnota) > 0"""


def kmeans_clusters(spark: SparkSession, df: DataFrame, key: str, features: list[str], k: int,
                    restarts: int = 10, seed: int = 42, max_iter: int = 100,
                    rows_per_partition: int = 200_000) -> DataFrame:
    """``(key, cluster)``: k-means on standardised ``features``, best of ``restarts`` seeds by cost.

    The number of partitions follows the row count alone (``rows_per_partition``),
    so small tables do not pay a task per core on every iteration, large
    ones are spread over the cluster, and every cluster finds the same segments.
    """
    assembled = VectorAssembler(inputCols=features, outputCol="_raw").transform(
        df.select(key, *[F.col(c).cast("double").alias(c) for c in features]))
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled).select(key, "features")
    # Fixed partitioning and order make the seeded initialisation depend on the data only.
    staged = stage(spark, scaled, "kmeans-input")
    partitions = max(1, -(-staged.count() // rows_per_partition))
    fixed = staged.repartition(partitions, key).sortWithinPartitions(key).cache()

    def fit(attempt: int):
        model = KMeans(k=k, seed=seed + attempt, maxIter=max_iter, featuresCol="features",
                       predictionCol="cluster").fit(fixed)
        return model.summary.trainingCost, attempt, model

    # The restarts are independent jobs; submitting them together keeps the cluster busy
    # while each one waits on its per-iteration scheduling.
    with ThreadPoolExecutor(max_workers=min(restarts, 4)) as pool:
        fits = list(pool.map(fit, range(restarts)))
    best = min(fits, key=lambda f: (f[0], f[1]))
    return best[2].transform(fixed).select(key, "cluster")


def _name_clusters(measures: DataFrame, clusters: DataFrame, key: str, order_by, names) -> DataFrame:
    """Attach segment names to clusters ranked by ``order_by`` (an aggregate), ties by cluster number."""
    joined = measures.join(clusters, key)
    ranked = joined.groupBy("cluster").agg(order_by.alias("_o")).withColumn(
        "_r", F.row_number().over(Window.orderBy(F.col("_o").desc(), F.col("cluster"))) - 1)
    label = F.element_at(F.array(*[F.lit(n) for n in names]), (F.col("_r") + 1).cast("int"))
    return joined.join(ranked.select("cluster", label.alias("segment")), "cluster")


def customer_segments_of(spark: SparkSession, rfm: DataFrame, k: int = 4) -> DataFrame:
    """RFM rows with a named segment: 'VIP' has the highest mean monetary value.

    The RFM rows and the named result (one row per customer) are written once,
    so the clustering, the naming and every profile read them instead of
    recomputing them from the sales tables.
    """
    rfm = stage(spark, rfm, "customer-rfm")
    clusters = kmeans_clusters(spark, rfm, "codparc", ["recency_days", "frequency", "monetary"], k)
    return stage(spark, _name_clusters(rfm, clusters, "codparc", F.avg(F.col("monetary").cast("double")),
                                       CUSTOMER_SEGMENT_NAMES), "customer-segments")


def customer_segments(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """One named segment per customer from k-means on standardised RFM."""
    return customer_segments_of(spark, customer_rfm(spark, root), k).select("codparc", "segment")


def segment_profiles_of(segmented: DataFrame) -> DataFrame:
    """Per customer segment: size, mean R/F/M, revenue and shares of customers and revenue."""
    totals = segmented.agg(F.count(F.lit(1)).alias("_all"), F.sum("monetary").alias("_revenue"))
    per = segmented.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("recency_days").alias("mean_recency"),
        F.avg("frequency").alias("mean_frequency"), F.avg(F.col("monetary").cast("double")).alias("mean_monetary"),
        F.sum("monetary").cast("decimal(28,2)").alias("revenue"))
    return with_totals(per, totals).select(
        "segment", "customers", "mean_recency", "mean_frequency", "mean_monetary", "revenue",
        (100 * F.col("customers") / F.col("_all")).alias("customer_pct"),
        F.coalesce(F.try_divide(100 * F.col("revenue").cast("double"), F.col("_revenue").cast("double")),
                   F.lit(0.0)).alias("revenue_pct"))


def customer_segment_profiles(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Profile of each customer segment."""
    return segment_profiles_of(customer_segments_of(spark, customer_rfm(spark, root), k))


def product_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Volume, revenue, revenue per unit, cost at mean book unit cost, and margin per product."""
    lines = load_sales_lines(spark, root)
    sold = lines.groupBy("codprod").agg(F.sum("qtdneg").cast("decimal(38,4)").alias("volume"),
                                        F.sum("vlrtot").cast("decimal(38,2)").alias("revenue"))
    unit_cost = read_table(spark, root, "stock").groupBy("codprod").agg(
        F.avg(F.col("vlrunit").cast("double")).alias("_unit_cost"))
    joined = sold.join(unit_cost, "codprod", "left")
    cost = F.col("volume").cast("double") * F.col("_unit_cost")
    revenue = F.col("revenue").cast("double")
    return joined.select(
        "codprod", "volume", "revenue",
        F.when(F.col("volume") == 0, F.lit(0.0)).otherwise(revenue / F.col("volume").cast("double"))
         .alias("unit_revenue"),
        cost.alias("cost"),
        F.when((F.col("revenue") == 0) | cost.isNull(), F.lit(0.0)).otherwise(100 * (revenue - cost) / revenue)
         .alias("margin"))


PRODUCT_METRICS_SQL = SALES_CTES + """,
sold AS (SELECT codprod, sum(qtdneg)::DECIMAL(38,4) AS volume, sum(vlrtot)::DECIMAL(38,2) AS revenue
         FROM sales_lines GROUP BY 1),
uc AS (SELECT codprod, avg(vlrunit::DOUBLE) AS unit_cost FROM stock GROUP BY 1)
SELECT codprod, volume, revenue,
       CASE WHEN volume = 0 THEN 0 ELSE revenue::DOUBLE / volume::DOUBLE END AS unit_revenue,
       volume::DOUBLE * unit_cost AS cost,
       CASE WHEN revenue = 0 OR unit_cost IS NULL THEN 0
            ELSE 100 * (revenue::DOUBLE - volume::DOUBLE * unit_cost) / revenue::DOUBLE END AS margin
FROM sold LEFT JOIN uc USING (codprod)"""


def product_segments_of(spark: SparkSession, metrics: DataFrame, k: int = 3) -> DataFrame:
    """Metric rows with a named segment: 'Estrela' holds the greatest total revenue.

    As for customers, the metric rows and the named result (one row per
    product) are written once and read by every later step.
    """
    metrics = stage(spark, metrics, "product-metrics")
    clusters = kmeans_clusters(spark, metrics, "codprod", ["volume", "revenue", "margin"], k)
    return stage(spark, _name_clusters(metrics, clusters, "codprod", F.sum("revenue"), PRODUCT_SEGMENT_NAMES),
                 "product-segments")


def product_segments(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """One named segment per sold product from k-means on standardised volume, revenue and margin."""
    return product_segments_of(spark, product_metrics(spark, root), k).select("codprod", "segment")


def product_profiles_of(segmented: DataFrame) -> DataFrame:
    """Per product segment: size, totals, shares, mean margin, top five products and ABC class counts."""
    classes = abc_classes(segmented.select("codprod", "revenue"), "codprod", "revenue")
    with_class = segmented.join(classes.select("codprod", "abc_class"), "codprod")
    totals = segmented.agg(F.count(F.lit(1)).alias("_all"), F.sum("revenue").alias("_revenue"))
    per = with_class.groupBy("segment").agg(
        F.count(F.lit(1)).alias("products"), F.sum("volume").cast("decimal(38,4)").alias("volume"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"), F.avg("margin").alias("mean_margin"),
        F.count_if(F.col("abc_class") == "A").alias("abc_a"), F.count_if(F.col("abc_class") == "B").alias("abc_b"),
        F.count_if(F.col("abc_class") == "C").alias("abc_c"))
    # Rank within each segment and keep five: the limit is applied before the shuffle, so no
    # segment's full product list is ever gathered in one place.
    order = Window.partitionBy("segment").orderBy(F.col("revenue").desc(), F.col("codprod").asc())
    best = segmented.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") <= 5)
    tops = best.groupBy("segment").agg(
        F.transform(F.array_sort(F.collect_list(F.struct(F.col("_r").alias("r"), F.col("codprod").alias("k")))),
                    lambda s: s["k"]).alias("top5"))
    return with_totals(per.join(tops, "segment"), totals).select(
        "segment", "products", "volume", "revenue", (100 * F.col("products") / F.col("_all")).alias("product_pct"),
        F.coalesce(F.try_divide(100 * F.col("revenue").cast("double"), F.col("_revenue").cast("double")),
                   F.lit(0.0)).alias("revenue_pct"),
        "mean_margin", "top5", "abc_a", "abc_b", "abc_c")


def product_segment_profiles(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Profile of each product segment."""
    return product_profiles_of(product_segments_of(spark, product_metrics(spark, root), k))
