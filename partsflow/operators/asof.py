"""As-of style lookups without pairing every row of a group with every other.

``next_greater`` finds, for each probe row, the smallest candidate value that
is greater than the probe's value within the same group.  A naive join on the
group with ``candidate > probe`` emits all pairs of a group, which explodes
for a hot customer holding a large share of the documents.  Instead:

1. probes and candidates are unioned and cut into fixed-width buckets of the
   ordering value; within ``(group, bucket)`` a forward-looking window finds the
   next candidate of the same bucket;
2. the smallest candidate of every ``(group, bucket)`` is aggregated, and a
   window over bucket-level rows (one per non-empty bucket) gives the first
   candidate of any strictly later bucket;
3. the answer is the in-bucket result, else the later-bucket one.

Every window partition is bounded by the bucket width or by the number of
buckets of a group, never by the size of the group itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_greater(probes: DataFrame, candidates: DataFrame, group: str, value: str,
                 out: str = "next_value", bucket_width: int = 100_000) -> DataFrame:
    """Add ``out`` to each probe row: the least candidate ``value`` greater than its own, same ``group``."""
    bucket = F.floor(F.col(value) / bucket_width)
    keys = probes.select(group, value).distinct().withColumn("_is_probe", F.lit(1))
    cands = candidates.select(group, value).distinct().withColumn("_is_probe", F.lit(0))
    events = keys.unionByName(cands).withColumn("_bucket", bucket)
    following = (Window.partitionBy(group, "_bucket").orderBy(value, "_is_probe")
                 .rowsBetween(1, Window.unboundedFollowing))
    in_bucket = (events.withColumn("_in_bucket",
                                   F.min(F.when(F.col("_is_probe") == 0, F.col(value))).over(following))
                 .filter(F.col("_is_probe") == 1))
    # Bucket-level rows: candidate minima and the buckets that hold probes.
    cand_buckets = (events.filter(F.col("_is_probe") == 0).groupBy(group, "_bucket")
                    .agg(F.min(value).alias("_bucket_min")).withColumn("_is_probe", F.lit(0)))
    probe_buckets = (in_bucket.select(group, "_bucket").distinct()
                     .withColumn("_bucket_min", F.lit(None).cast(cand_buckets.schema["_bucket_min"].dataType))
                     .withColumn("_is_probe", F.lit(1)))
    later = (Window.partitionBy(group).orderBy("_bucket", "_is_probe")
             .rowsBetween(1, Window.unboundedFollowing))
    first_later = (cand_buckets.unionByName(probe_buckets)
                   .withColumn("_first_later", F.min("_bucket_min").over(later))
                   .filter(F.col("_is_probe") == 1).select(group, "_bucket", "_first_later"))
    resolved = in_bucket.join(first_later, [group, "_bucket"], "left").select(
        group, value, F.coalesce("_in_bucket", "_first_later").alias(out))
    return probes.join(resolved, [group, value], "left")
