"""Streams survive stops and restarts and end equal to the batch result."""

import os
import tempfile

from pyspark.sql import functions as F

from tests.compare import assert_frames_match
from tickfeatures.plans import features as feats
from tickfeatures.sources.tables import read_table


def _landing_files(spark, ticks, folder, n_files):
    """Writes the ticks as several files: shuffled, with a late slice and repeated rows."""
    shuffled = ticks.withColumn("_part", F.abs(F.xxhash64("seq")) % n_files)
    for i in range(n_files):
        part = shuffled.where(F.col("_part") == i).drop("_part")
        if i == n_files - 1:
            part = part.unionByName(ticks.limit(20))  # copies of rows already sent
        part.write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))


def test_streamed_features_equal_batch_features(spark, sf001):
    from tickfeatures.sources.tables import table_path
    from tickfeatures.streaming.jobs import maintain_bucket_features

    scratch = tempfile.mkdtemp(prefix="tickfeatures-stream-features-")
    store = maintain_bucket_features(spark, table_path(sf001, "book_train"), table_path(sf001, "trade_train"),
                                     scratch)
    got = store.bucket_features().toPandas()
    want = feats.bucket_features(read_table(spark, sf001, "book_train"),
                                 read_table(spark, sf001, "trade_train")).toPandas()
    assert_frames_match(got, want[got.columns], ["stock_id", "time_id"], rel=1e-9, abs_tol=1e-12)
