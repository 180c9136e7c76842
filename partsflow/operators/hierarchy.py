"""Everyone below a leader, at any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.session import stage


def members_below(people: DataFrame, key: str, leader: str) -> DataFrame:
    """``(leader, member)`` for everyone in ``people`` from whom one or more steps to ``leader`` lead to that leader.

    A ``leader`` that is null or names nobody leads nowhere; everyone in a circle is below everyone else in it, and below
    themselves.  Each round joins the pairs with themselves, which doubles the depth covered, and is written out; the rounds
    end when no pair is new.  The result has one row per person and leader above, so it grows with the depth.
    """
    keys = people.select(F.col(key).alias("leader")).distinct()
    pairs = people.select(F.col(leader).alias("leader"), F.col(key).alias("member")).join(keys, "leader", "left_semi").distinct()
    pairs = stage(people.sparkSession, pairs, "hierarchy")
    known = pairs.count()
    while True:
        lower = pairs.select(F.col("leader").alias("member"), F.col("member").alias("lower"))
        further = pairs.join(lower, "member").select("leader", F.col("lower").alias("member"))
        pairs = stage(people.sparkSession, pairs.union(further).distinct(), "hierarchy")
        found = pairs.count()
        if found == known:
            return pairs
        known = found
