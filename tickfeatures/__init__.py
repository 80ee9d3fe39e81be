"""tickfeatures: Spark-native volatility features and models for order-book and trade ticks.

The library turns order-book snapshots and trade records into one feature row per
``(stock_id, time_id)`` bucket, adds cross-sectional context, scales the result and
trains cross-validated regressors, all as Spark DataFrame plans.

Subpackages:

* ``sources``   -- declared schemas, table readers, ingestion with quarantine, sinks.
* ``functions`` -- column expressions (weighted price, guarded logs, skewness, RMSPE).
* ``operators`` -- DataFrame -> DataFrame building blocks (ordered tick series,
  bucket statistics, context, vocabulary, folds, scalers, models).
* ``plans``     -- named jobs that read the tick tables and return a DataFrame.
* ``streaming`` -- incremental maintenance of bucket features from tick streams.
"""

BUCKET_KEYS = ("stock_id", "time_id")

__all__ = ["BUCKET_KEYS"]
