-- Data-quality defect counts per bucket of the four tick tables.
WITH book_train_rows AS (
    SELECT stock_id, time_id, seconds_in_bucket, seq, count(*) OVER (PARTITION BY stock_id, time_id, seq) AS copies,
           row_number() OVER (PARTITION BY stock_id, time_id, seq) AS copy_no,
           (seconds_in_bucket < 0 OR seconds_in_bucket >= 600) AS out_of_range_seconds,
           coalesce((bid_price1 IS NULL OR lower(CAST(bid_price1 AS VARCHAR)) IN ('nan', '-nan') OR bid_price1 <= 0) OR (ask_price1 IS NULL OR lower(CAST(ask_price1 AS VARCHAR)) IN ('nan', '-nan') OR ask_price1 <= 0), FALSE) AS bad_price,
           coalesce(bid_size1 + ask_size1 = 0, FALSE) AS bad_size,
           coalesce(bid_price2 IS NULL OR ask_price2 IS NULL OR bid_size2 IS NULL OR ask_size2 IS NULL, FALSE) AS null_level2,
           coalesce(NOT lower(CAST(bid_price1 AS VARCHAR)) IN ('nan', '-nan') AND NOT lower(CAST(ask_price1 AS VARCHAR)) IN ('nan', '-nan') AND bid_price1 > 0 AND ask_price1 > 0 AND bid_price1 >= ask_price1, FALSE) AS crossed
    FROM book_train
),
book_train_distinct AS (
    SELECT *, count(*) OVER (PARTITION BY stock_id, time_id, seconds_in_bucket) AS same_second
    FROM book_train_rows WHERE copy_no = 1
),
book_train_report AS (
    SELECT 'book_train' AS source, stock_id, time_id, CAST(sum(copies) AS BIGINT) AS rows,
           CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
           CAST(count(*) FILTER (WHERE out_of_range_seconds) AS BIGINT) AS out_of_range_seconds,
           CAST(count(*) FILTER (WHERE bad_price) AS BIGINT) AS bad_price,
           CAST(count(*) FILTER (WHERE bad_size) AS BIGINT) AS bad_size,
           CAST(count(*) FILTER (WHERE null_level2) AS BIGINT) AS null_level2,
           CAST(count(*) FILTER (WHERE crossed) AS BIGINT) AS crossed,
           CAST(count(*) FILTER (WHERE same_second >= 2) AS BIGINT) AS shared_second
    FROM book_train_distinct GROUP BY stock_id, time_id
),
book_test_rows AS (
    SELECT stock_id, time_id, seconds_in_bucket, seq, count(*) OVER (PARTITION BY stock_id, time_id, seq) AS copies,
           row_number() OVER (PARTITION BY stock_id, time_id, seq) AS copy_no,
           (seconds_in_bucket < 0 OR seconds_in_bucket >= 600) AS out_of_range_seconds,
           coalesce((bid_price1 IS NULL OR lower(CAST(bid_price1 AS VARCHAR)) IN ('nan', '-nan') OR bid_price1 <= 0) OR (ask_price1 IS NULL OR lower(CAST(ask_price1 AS VARCHAR)) IN ('nan', '-nan') OR ask_price1 <= 0), FALSE) AS bad_price,
           coalesce(bid_size1 + ask_size1 = 0, FALSE) AS bad_size,
           coalesce(bid_price2 IS NULL OR ask_price2 IS NULL OR bid_size2 IS NULL OR ask_size2 IS NULL, FALSE) AS null_level2,
           coalesce(NOT lower(CAST(bid_price1 AS VARCHAR)) IN ('nan', '-nan') AND NOT lower(CAST(ask_price1 AS VARCHAR)) IN ('nan', '-nan') AND bid_price1 > 0 AND ask_price1 > 0 AND bid_price1 >= ask_price1, FALSE) AS crossed
    FROM book_test
),
book_test_distinct AS (
    SELECT *, count(*) OVER (PARTITION BY stock_id, time_id, seconds_in_bucket) AS same_second
    FROM book_test_rows WHERE copy_no = 1
),
book_test_report AS (
    SELECT 'book_test' AS source, stock_id, time_id, CAST(sum(copies) AS BIGINT) AS rows,
           CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
           CAST(count(*) FILTER (WHERE out_of_range_seconds) AS BIGINT) AS out_of_range_seconds,
           CAST(count(*) FILTER (WHERE bad_price) AS BIGINT) AS bad_price,
           CAST(count(*) FILTER (WHERE bad_size) AS BIGINT) AS bad_size,
           CAST(count(*) FILTER (WHERE null_level2) AS BIGINT) AS null_level2,
           CAST(count(*) FILTER (WHERE crossed) AS BIGINT) AS crossed,
           CAST(count(*) FILTER (WHERE same_second >= 2) AS BIGINT) AS shared_second
    FROM book_test_distinct GROUP BY stock_id, time_id
),
trade_train_rows AS (
    SELECT stock_id, time_id, seconds_in_bucket, seq, count(*) OVER (PARTITION BY stock_id, time_id, seq) AS copies,
           row_number() OVER (PARTITION BY stock_id, time_id, seq) AS copy_no,
           (seconds_in_bucket < 0 OR seconds_in_bucket >= 600) AS out_of_range_seconds,
           coalesce((price IS NULL OR lower(CAST(price AS VARCHAR)) IN ('nan', '-nan') OR price <= 0), FALSE) AS bad_price,
           coalesce(size = 0 OR order_count IS NULL OR order_count = 0, FALSE) AS bad_size,
           coalesce(FALSE, FALSE) AS null_level2,
           coalesce(FALSE, FALSE) AS crossed
    FROM trade_train
),
trade_train_distinct AS (
    SELECT *, count(*) OVER (PARTITION BY stock_id, time_id, seconds_in_bucket) AS same_second
    FROM trade_train_rows WHERE copy_no = 1
),
trade_train_report AS (
    SELECT 'trade_train' AS source, stock_id, time_id, CAST(sum(copies) AS BIGINT) AS rows,
           CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
           CAST(count(*) FILTER (WHERE out_of_range_seconds) AS BIGINT) AS out_of_range_seconds,
           CAST(count(*) FILTER (WHERE bad_price) AS BIGINT) AS bad_price,
           CAST(count(*) FILTER (WHERE bad_size) AS BIGINT) AS bad_size,
           CAST(count(*) FILTER (WHERE null_level2) AS BIGINT) AS null_level2,
           CAST(count(*) FILTER (WHERE crossed) AS BIGINT) AS crossed,
           CAST(count(*) FILTER (WHERE same_second >= 2) AS BIGINT) AS shared_second
    FROM trade_train_distinct GROUP BY stock_id, time_id
),
trade_test_rows AS (
    SELECT stock_id, time_id, seconds_in_bucket, seq, count(*) OVER (PARTITION BY stock_id, time_id, seq) AS copies,
           row_number() OVER (PARTITION BY stock_id, time_id, seq) AS copy_no,
           (seconds_in_bucket < 0 OR seconds_in_bucket >= 600) AS out_of_range_seconds,
           coalesce((price IS NULL OR lower(CAST(price AS VARCHAR)) IN ('nan', '-nan') OR price <= 0), FALSE) AS bad_price,
           coalesce(size = 0 OR order_count IS NULL OR order_count = 0, FALSE) AS bad_size,
           coalesce(FALSE, FALSE) AS null_level2,
           coalesce(FALSE, FALSE) AS crossed
    FROM trade_test
),
trade_test_distinct AS (
    SELECT *, count(*) OVER (PARTITION BY stock_id, time_id, seconds_in_bucket) AS same_second
    FROM trade_test_rows WHERE copy_no = 1
),
trade_test_report AS (
    SELECT 'trade_test' AS source, stock_id, time_id, CAST(sum(copies) AS BIGINT) AS rows,
           CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
           CAST(count(*) FILTER (WHERE out_of_range_seconds) AS BIGINT) AS out_of_range_seconds,
           CAST(count(*) FILTER (WHERE bad_price) AS BIGINT) AS bad_price,
           CAST(count(*) FILTER (WHERE bad_size) AS BIGINT) AS bad_size,
           CAST(count(*) FILTER (WHERE null_level2) AS BIGINT) AS null_level2,
           CAST(count(*) FILTER (WHERE crossed) AS BIGINT) AS crossed,
           CAST(count(*) FILTER (WHERE same_second >= 2) AS BIGINT) AS shared_second
    FROM trade_test_distinct GROUP BY stock_id, time_id
)
SELECT * FROM book_train_report
UNION ALL
SELECT * FROM book_test_report
UNION ALL
SELECT * FROM trade_train_report
UNION ALL
SELECT * FROM trade_test_report
