-- Each trade against the latest usable quote of its bucket, summed by bucket.
WITH quotes AS (
    SELECT stock_id, time_id, seconds_in_bucket, seq, (bid_price1 + ask_price1) / 2 AS mid
    FROM book_train
    WHERE isfinite(bid_price1) AND isfinite(ask_price1) AND bid_price1 > 0 AND bid_price1 < ask_price1
),
trades AS (
    SELECT DISTINCT stock_id, time_id, seconds_in_bucket, seq, price, size FROM trade_train
),
matched AS (
    SELECT t.stock_id, t.time_id, t.seq, any_value(t.price) AS price, any_value(t.size) AS size,
           arg_max(q.mid, (q.seconds_in_bucket, q.seq)) AS mid
    FROM trades t LEFT JOIN quotes q
      ON q.stock_id = t.stock_id AND q.time_id = t.time_id AND q.seconds_in_bucket <= t.seconds_in_bucket
    GROUP BY t.stock_id, t.time_id, t.seq
),
valued AS (
    SELECT *, CASE WHEN mid IS NOT NULL AND isfinite(price) AND price > 0
                   THEN CASE WHEN abs(price - mid) > 1e-9 THEN price - mid ELSE 0 END END AS d
    FROM matched
),
sums AS (
    SELECT stock_id, time_id, CAST(count(*) AS BIGINT) AS n_trades, CAST(count(d) AS BIGINT) AS n_matched,
           avg(2 * abs(d) / mid) AS effective_spread,
           CAST(coalesce(sum(size) FILTER (d > 0), 0) AS BIGINT) AS buy_size,
           CAST(coalesce(sum(size) FILTER (d < 0), 0) AS BIGINT) AS sell_size
    FROM valued GROUP BY stock_id, time_id
)
SELECT *, CAST(buy_size - sell_size AS DOUBLE) / nullif(buy_size + sell_size, 0) AS imbalance FROM sums
