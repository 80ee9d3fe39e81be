-- Whole-bucket trade statistics, every NULL result set to 0.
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
)
SELECT stock_id, time_id,
    coalesce(CAST(count(*) AS BIGINT), 0) AS trade_time_id_count,
    coalesce(avg(price), 0) AS trade_price_mean,
    coalesce(stddev_samp(price), 0) AS trade_price_std,
    coalesce(max(price) - min(price), 0) AS trade_price_max_sub_min,
    coalesce(avg(log_return), 0) AS trade_log_return_mean,
    coalesce(stddev_samp(log_return), 0) AS trade_log_return_std,
    coalesce(coalesce(sum(abs(log_return)), 0), 0) AS trade_log_return_abs_sum,
    coalesce(sqrt(coalesce(sum(log_return * log_return), 0)), 0) AS trade_log_return_rv,
    coalesce(CAST(coalesce(sum(size), 0) AS BIGINT), 0) AS trade_size_sum,
    coalesce(CAST(max(size) - min(size) AS BIGINT), 0) AS trade_size_max_sub_min,
    coalesce(CAST(coalesce(sum(order_count), 0) AS BIGINT), 0) AS trade_order_count_sum,
    coalesce(CAST(max(order_count) - min(order_count) AS BIGINT), 0) AS trade_order_count_max_sub_min,
    coalesce(coalesce(sum(amount), 0), 0) AS trade_amount_sum,
    coalesce(avg(amount), 0) AS trade_amount_mean,
    coalesce(stddev_samp(amount), 0) AS trade_amount_std,
    coalesce(max(amount) - min(amount), 0) AS trade_amount_max_sub_min,
    coalesce(avg(size_div_order_count), 0) AS trade_size_div_order_count_mean,
    coalesce(stddev_samp(size_div_order_count), 0) AS trade_size_div_order_count_std,
    coalesce(avg(seconds_diff), 0) AS trade_seconds_diff_mean,
    coalesce(stddev_samp(seconds_diff), 0) AS trade_seconds_diff_std,
    coalesce(coalesce(sum(abs(seconds_diff)), 0), 0) AS trade_seconds_diff_abs_sum,
    coalesce(sqrt(coalesce(sum(seconds_diff * seconds_diff), 0)), 0) AS trade_seconds_diff_rv
FROM ticks
GROUP BY stock_id, time_id
