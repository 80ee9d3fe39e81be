"""Groups of stocks whose values move together: pairwise correlations, then k-means.

There is one profile per listed stock, with one correlation per listed stock, so the
tables here grow with the number of stocks and not with time.  Only the group means
(``k`` profiles) ever reach the Spark driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfeatures.session import checkpoint_ready

MIN_SHARED = 3
N_CLUSTERS = 7
# A stock only changes to a group whose mean is nearer by more than this.
TOLERANCE = 1e-9


def correlation_profiles(values: DataFrame, value: str = "target", min_shared: int = MIN_SHARED) -> DataFrame:
    """``(stock_id, profile)``: each stock's correlation with every stock, in the order of ids.

    ``values`` has one row for each stock and time id.  The correlation is taken over the time
    ids that both stocks have; it is 1 with the stock itself, and 0 where fewer than
    ``min_shared`` are shared or one side is constant over them.
    """
    x = values.select("time_id", F.col("stock_id").alias("a"), F.col(value).alias("x"))
    y = values.select("time_id", F.col("stock_id").alias("b"), F.col(value).alias("y"))
    is_constant = (F.min("x") == F.max("x")) | (F.min("y") == F.max("y"))
    found = x.join(y, "time_id").where("a < b").groupBy("a", "b").agg(
        F.when((F.count(F.lit(1)) >= min_shared) & ~is_constant, F.corr("x", "y")).alias("r")).where("r <> 0")
    stocks = values.select("stock_id").distinct()
    both_ways = found.select("a", "b", "r").union(found.select("b", "a", "r")).union(
        stocks.select("stock_id", "stock_id", F.lit(1.0)))
    known = both_ways.groupBy("a").agg(F.map_from_entries(F.collect_list(F.struct("b", "r"))).alias("known"))
    # The ids of all stocks, once for every stock: a profile is as long as this list.
    ids = stocks.agg(F.array_sort(F.collect_list("stock_id")).alias("ids"))
    return known.join(F.broadcast(ids)).select(F.col("a").alias("stock_id"), F.transform(
        "ids", lambda b: F.coalesce(F.try_element_at("known", b), F.lit(0.0))).alias("profile"))


def _assigned(rows: DataFrame, means: np.ndarray) -> DataFrame:
    """``rows`` with the nearest of ``means`` as ``next``, and the squared distance ``far``."""
    def nearest(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            profiles, now = np.stack(pdf["profile"].to_numpy()), pdf["cluster"].to_numpy()
            distances = ((profiles[:, None, :] - means[None]) ** 2).sum(axis=2)
            best, at = distances.argmin(axis=1), np.arange(len(now))
            stays = (now >= 0) & (distances[at, now] <= distances[at, best] + TOLERANCE)
            best = np.where(stays, now, best)
            yield pd.DataFrame({"stock_id": pdf["stock_id"], "profile": pdf["profile"], "cluster": now,
                                "next": best, "far": distances[at, best]})

    return rows.mapInPandas(nearest, "stock_id long, profile array<double>, cluster int, next int, far double")


def cluster_profiles(profiles: DataFrame, k: int = N_CLUSTERS, seed: int = 1) -> DataFrame:
    """``(stock_id, cluster)`` by k-means on the profiles, run until no stock changes its group.

    MLlib finds the starting means.  A group that is left empty starts again at the profile
    farthest from its mean, so none is empty if there are ``k`` different profiles; with
    fewer, there are fewer groups.
    """
    checkpoint_ready(profiles.sparkSession)
    rows = profiles.select("stock_id", "profile", F.lit(-1).alias("cluster")).checkpoint()
    k = min(k, rows.select("profile").distinct().limit(k).count())
    if k == 0:
        return rows.select("stock_id", "cluster")
    vectors = rows.select(array_to_vector("profile").alias("features"))
    means = np.array(KMeans(k=k, seed=seed).fit(vectors).clusterCenters()) if k > 1 else None
    if means is None or len(means) < k:
        means = np.array([r[0] for r in rows.select("profile").distinct().orderBy("profile").limit(k).collect()])
    while True:
        moved = _assigned(rows, means).checkpoint()
        is_same = moved.where("cluster <> next").isEmpty()
        groups = {r.next: r.mean.toArray() for r in moved.groupBy("next").agg(
            Summarizer.mean(array_to_vector("profile")).alias("mean")).collect()}
        empty = [i for i in range(k) if i not in groups]
        if is_same and not empty:
            return moved.select("stock_id", "cluster")
        if empty:
            farthest = moved.select("profile", "far").distinct().orderBy(F.desc("far"), "profile").limit(len(empty)).collect()
            groups |= {i: np.array(r.profile) for i, r in zip(empty, farthest)}
        means = np.array([groups[i] for i in range(k)])
        rows = moved.select("stock_id", "profile", F.col("next").alias("cluster"))
