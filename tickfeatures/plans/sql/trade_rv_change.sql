-- Second-half trade volatility against the group just before it in (time_id, segment) order within the stock.
WITH distinct_rows AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY stock_id, time_id, seq ORDER BY seconds_in_bucket) AS copy_no
        FROM trade_train
    ) WHERE copy_no = 1
),
clean AS (
    SELECT stock_id, time_id, seconds_in_bucket, seq, CASE WHEN lower(CAST(price AS VARCHAR)) IN ('nan', '-nan', 'inf', '-inf', 'infinity', '-infinity') THEN NULL ELSE price END AS price, size, order_count
    FROM distinct_rows
),
ticks AS (
    SELECT stock_id, time_id, seconds_in_bucket, seq, price, size, order_count,
           price * size AS amount,
           CASE WHEN price > 0 THEN ln(price) END - lag(CASE WHEN price > 0 THEN ln(price) END) OVER w AS log_return,
           price / NULLIF(order_count, 0) AS size_div_order_count,
           CAST(seconds_in_bucket - lag(seconds_in_bucket) OVER w AS DOUBLE) AS seconds_diff,
           CASE WHEN seconds_in_bucket >= 0 AND seconds_in_bucket < 300 THEN 0 WHEN seconds_in_bucket >= 300 AND seconds_in_bucket < 600 THEN 1 ELSE -1 END AS segment
    FROM clean
    WINDOW w AS (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket, seq)
),
halves AS (
    SELECT stock_id, time_id, segment,
           sqrt(coalesce(sum(log_return * log_return), 0)) AS rv_0
    FROM ticks GROUP BY stock_id, time_id, segment
),
ordered AS (
    SELECT *,
           lag(rv_0) OVER (PARTITION BY stock_id ORDER BY time_id, segment) AS prev_0
    FROM halves
)
SELECT stock_id, time_id,
       rv_0 - prev_0 AS trade_log_return_rv_diff,
       (rv_0 - prev_0) / (prev_0 + 0.000001) AS trade_log_return_rv_pct_change
FROM ordered WHERE segment = 1
