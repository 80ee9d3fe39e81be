-- Every ten-second bar of every bucket with usable quotes, filled from the close before it.
WITH quotes AS (
    SELECT DISTINCT stock_id, time_id, seconds_in_bucket // 10 AS bar, seconds_in_bucket AS s, seq,
           (bid_price1 * ask_size1 + ask_price1 * bid_size1) / (bid_size1 + ask_size1) AS p
    FROM book_train
    WHERE seconds_in_bucket BETWEEN 0 AND 599 AND isfinite(bid_price1) AND isfinite(ask_price1)
      AND bid_price1 > 0 AND bid_price1 < ask_price1 AND bid_size1 + ask_size1 <> 0
),
quoted AS (
    SELECT stock_id, time_id, bar, arg_min(p, (s, seq)) AS o, max(p) AS h, min(p) AS l, arg_max(p, (s, seq)) AS c, count(*) AS n
    FROM quotes GROUP BY stock_id, time_id, bar
),
traded AS (
    SELECT stock_id, time_id, bar, sum(size) AS volume, sum(price * size) / sum(size) AS vwap
    FROM (SELECT DISTINCT stock_id, time_id, seconds_in_bucket // 10 AS bar, seq, price, size FROM trade_train
          WHERE seconds_in_bucket BETWEEN 0 AND 599 AND isfinite(price) AND price > 0 AND size > 0)
    GROUP BY stock_id, time_id, bar
),
grid AS (
    SELECT stock_id, time_id, unnest(range(60)) AS bar FROM (SELECT DISTINCT stock_id, time_id FROM quotes)
),
filled AS (
    SELECT *, last_value(c IGNORE NULLS) OVER (PARTITION BY stock_id, time_id ORDER BY bar) AS carried
    FROM grid LEFT JOIN quoted USING (stock_id, time_id, bar)
)
SELECT stock_id, time_id, CAST(bar AS INTEGER) AS bar, coalesce(o, carried) AS open, coalesce(h, carried) AS high,
       coalesce(l, carried) AS low, coalesce(c, carried) AS close, coalesce(n, 0) AS n_quotes,
       CAST(coalesce(volume, 0) AS BIGINT) AS volume, vwap
FROM filled LEFT JOIN traded USING (stock_id, time_id, bar)
