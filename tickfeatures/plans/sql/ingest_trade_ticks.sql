-- Distinct-seq trades of both splits with NaN prices stored as NULL.
SELECT split, stock_id, time_id, seconds_in_bucket, price, size, order_count, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY split, seq ORDER BY seconds_in_bucket) AS copy_no FROM (
        SELECT 'train' AS split, stock_id, time_id, seconds_in_bucket, CASE WHEN lower(CAST(price AS VARCHAR)) IN ('nan', '-nan', 'inf', '-inf', 'infinity', '-infinity') THEN NULL ELSE price END AS price, size, order_count, seq FROM trade_train
        UNION ALL
        SELECT 'test' AS split, stock_id, time_id, seconds_in_bucket, CASE WHEN lower(CAST(price AS VARCHAR)) IN ('nan', '-nan', 'inf', '-inf', 'infinity', '-infinity') THEN NULL ELSE price END AS price, size, order_count, seq FROM trade_test
    )
) WHERE copy_no = 1 AND stock_id IS NOT NULL AND time_id IS NOT NULL
  AND seconds_in_bucket IS NOT NULL AND seq IS NOT NULL
