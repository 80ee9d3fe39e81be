-- Per split and bucket: presence of book ticks, trades and a target or request.
WITH train_trades AS (
    SELECT stock_id, time_id, CAST(count(*) AS BIGINT) AS trade_rows,
           CAST(count(*) FILTER (WHERE seconds_in_bucket >= 0 AND seconds_in_bucket < 300) AS BIGINT) AS first_half,
           CAST(count(*) FILTER (WHERE seconds_in_bucket >= 300 AND seconds_in_bucket < 600) AS BIGINT) AS second_half
    FROM (SELECT DISTINCT ON (stock_id, time_id, seq) * FROM trade_train) GROUP BY stock_id, time_id
),
train_book AS (SELECT DISTINCT stock_id, time_id FROM book_train),
train_keys AS (SELECT DISTINCT stock_id, time_id FROM train_targets),
train_buckets AS (
    SELECT stock_id, time_id FROM train_book UNION SELECT stock_id, time_id FROM train_trades
    UNION SELECT stock_id, time_id FROM train_keys
),
train_report AS (
    SELECT 'train' AS split, b.stock_id, b.time_id,
           bk.stock_id IS NOT NULL AS has_book, t.stock_id IS NOT NULL AS has_trades,
           k.stock_id IS NOT NULL AS has_key, b.stock_id IN (SELECT stock_id FROM book_train) AS known_stock,
           coalesce(t.trade_rows, 0) AS trade_rows, coalesce(t.first_half, 0) AS trades_first_half,
           coalesce(t.second_half, 0) AS trades_second_half
    FROM train_buckets b
    LEFT JOIN train_book bk USING (stock_id, time_id)
    LEFT JOIN train_trades t USING (stock_id, time_id)
    LEFT JOIN train_keys k USING (stock_id, time_id)
),
test_trades AS (
    SELECT stock_id, time_id, CAST(count(*) AS BIGINT) AS trade_rows,
           CAST(count(*) FILTER (WHERE seconds_in_bucket >= 0 AND seconds_in_bucket < 300) AS BIGINT) AS first_half,
           CAST(count(*) FILTER (WHERE seconds_in_bucket >= 300 AND seconds_in_bucket < 600) AS BIGINT) AS second_half
    FROM (SELECT DISTINCT ON (stock_id, time_id, seq) * FROM trade_test) GROUP BY stock_id, time_id
),
test_book AS (SELECT DISTINCT stock_id, time_id FROM book_test),
test_keys AS (SELECT DISTINCT stock_id, time_id FROM test_requests),
test_buckets AS (
    SELECT stock_id, time_id FROM test_book UNION SELECT stock_id, time_id FROM test_trades
    UNION SELECT stock_id, time_id FROM test_keys
),
test_report AS (
    SELECT 'test' AS split, b.stock_id, b.time_id,
           bk.stock_id IS NOT NULL AS has_book, t.stock_id IS NOT NULL AS has_trades,
           k.stock_id IS NOT NULL AS has_key, b.stock_id IN (SELECT stock_id FROM book_train) AS known_stock,
           coalesce(t.trade_rows, 0) AS trade_rows, coalesce(t.first_half, 0) AS trades_first_half,
           coalesce(t.second_half, 0) AS trades_second_half
    FROM test_buckets b
    LEFT JOIN test_book bk USING (stock_id, time_id)
    LEFT JOIN test_trades t USING (stock_id, time_id)
    LEFT JOIN test_keys k USING (stock_id, time_id)
)
SELECT * FROM train_report
UNION ALL
SELECT * FROM test_report
