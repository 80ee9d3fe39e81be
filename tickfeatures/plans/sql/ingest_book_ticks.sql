-- Distinct-seq book snapshots of both splits with NaN prices stored as NULL.
SELECT split, stock_id, time_id, seconds_in_bucket, bid_price1, ask_price1, bid_price2, ask_price2, bid_size1, ask_size1, bid_size2, ask_size2, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY split, seq ORDER BY seconds_in_bucket) AS copy_no FROM (
        SELECT 'train' AS split, stock_id, time_id, seconds_in_bucket, CASE WHEN lower(CAST(bid_price1 AS VARCHAR)) IN ('nan', '-nan', 'inf', '-inf', 'infinity', '-infinity') THEN NULL ELSE bid_price1 END AS bid_price1, CASE WHEN lower(CAST(ask_price1 AS VARCHAR)) IN ('nan', '-nan', 'inf', '-inf', 'infinity', '-infinity') THEN NULL ELSE ask_price1 END AS ask_price1, CASE WHEN lower(CAST(bid_price2 AS VARCHAR)) IN ('nan', '-nan', 'inf', '-inf', 'infinity', '-infinity') THEN NULL ELSE bid_price2 END AS bid_price2, CASE WHEN lower(CAST(ask_price2 AS VARCHAR)) IN ('nan', '-nan', 'inf', '-inf', 'infinity', '-infinity') THEN NULL ELSE ask_price2 END AS ask_price2, bid_size1, ask_size1, bid_size2, ask_size2, seq FROM book_train
        UNION ALL
        SELECT 'test' AS split, stock_id, time_id, seconds_in_bucket, CASE WHEN lower(CAST(bid_price1 AS VARCHAR)) IN ('nan', '-nan', 'inf', '-inf', 'infinity', '-infinity') THEN NULL ELSE bid_price1 END AS bid_price1, CASE WHEN lower(CAST(ask_price1 AS VARCHAR)) IN ('nan', '-nan', 'inf', '-inf', 'infinity', '-infinity') THEN NULL ELSE ask_price1 END AS ask_price1, CASE WHEN lower(CAST(bid_price2 AS VARCHAR)) IN ('nan', '-nan', 'inf', '-inf', 'infinity', '-infinity') THEN NULL ELSE bid_price2 END AS bid_price2, CASE WHEN lower(CAST(ask_price2 AS VARCHAR)) IN ('nan', '-nan', 'inf', '-inf', 'infinity', '-infinity') THEN NULL ELSE ask_price2 END AS ask_price2, bid_size1, ask_size1, bid_size2, ask_size2, seq FROM book_test
    )
) WHERE copy_no = 1 AND stock_id IS NOT NULL AND time_id IS NOT NULL
  AND seconds_in_bucket IS NOT NULL AND seq IS NOT NULL
