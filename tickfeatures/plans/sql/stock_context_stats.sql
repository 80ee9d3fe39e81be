-- Per stock: mean, std and bias-adjusted skew of eight volatility features over the labelled buckets.
WITH book_distinct AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY stock_id, time_id, seq ORDER BY seconds_in_bucket) AS copy_no
        FROM book_train
    ) WHERE copy_no = 1
),
book_clean AS (
    SELECT stock_id, time_id, seconds_in_bucket, seq,
           CASE WHEN lower(CAST(bid_price1 AS VARCHAR)) IN ('nan', '-nan', 'inf', '-inf', 'infinity', '-infinity') THEN NULL ELSE bid_price1 END AS bp1, CASE WHEN lower(CAST(ask_price1 AS VARCHAR)) IN ('nan', '-nan', 'inf', '-inf', 'infinity', '-infinity') THEN NULL ELSE ask_price1 END AS ap1,
           CASE WHEN lower(CAST(bid_price2 AS VARCHAR)) IN ('nan', '-nan', 'inf', '-inf', 'infinity', '-infinity') THEN NULL ELSE bid_price2 END AS bp2, CASE WHEN lower(CAST(ask_price2 AS VARCHAR)) IN ('nan', '-nan', 'inf', '-inf', 'infinity', '-infinity') THEN NULL ELSE ask_price2 END AS ap2,
           bid_size1 AS bs1, ask_size1 AS as1, bid_size2 AS bs2, ask_size2 AS as2
    FROM book_distinct
),
waps AS (
    SELECT *, (bp1 * as1 + ap1 * bs1) / NULLIF(bs1 + as1, 0) AS wap1,
              (bp2 * as2 + ap2 * bs2) / NULLIF(bs2 + as2, 0) AS wap2
    FROM book_clean
),
book_tick_rows AS (
    SELECT stock_id, time_id, seconds_in_bucket, seq, wap1, wap2,
           CASE WHEN wap1 > 0 THEN ln(wap1) END - lag(CASE WHEN wap1 > 0 THEN ln(wap1) END) OVER w AS log_return_wap1,
           CASE WHEN wap2 > 0 THEN ln(wap2) END - lag(CASE WHEN wap2 > 0 THEN ln(wap2) END) OVER w AS log_return_wap2,
           wap1 - wap2 AS wap_balance,
           (ap1 - bp1) / NULLIF((ap1 + bp1) / 2, 0) AS price_spread1,
           (ap2 - bp2) / NULLIF((ap2 + bp2) / 2, 0) AS price_spread2,
           bp1 - bp2 AS bid_spread,
           ap2 - ap1 AS ask_spread,
           (bp1 - bp2) - (ap1 - ap2) AS bid_ask_spread,
           (as1 + as2) + (bs1 + bs2) AS total_volume,
           (as1 + as2) - (bs1 + bs2) AS volume_imbalance,
           CASE WHEN seconds_in_bucket >= 0 AND seconds_in_bucket < 300 THEN 0 WHEN seconds_in_bucket >= 300 AND seconds_in_bucket < 600 THEN 1 ELSE -1 END AS segment
    FROM waps
    WINDOW w AS (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket, seq)
),
trade_distinct AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY stock_id, time_id, seq ORDER BY seconds_in_bucket) AS copy_no
        FROM trade_train
    ) WHERE copy_no = 1
),
trade_clean AS (
    SELECT stock_id, time_id, seconds_in_bucket, seq, CASE WHEN lower(CAST(price AS VARCHAR)) IN ('nan', '-nan', 'inf', '-inf', 'infinity', '-infinity') THEN NULL ELSE price END AS price, size, order_count
    FROM trade_distinct
),
trade_tick_rows AS (
    SELECT stock_id, time_id, seconds_in_bucket, seq, price, size, order_count,
           price * size AS amount,
           CASE WHEN price > 0 THEN ln(price) END - lag(CASE WHEN price > 0 THEN ln(price) END) OVER w AS log_return,
           price / NULLIF(order_count, 0) AS size_div_order_count,
           CAST(seconds_in_bucket - lag(seconds_in_bucket) OVER w AS DOUBLE) AS seconds_diff,
           CASE WHEN seconds_in_bucket >= 0 AND seconds_in_bucket < 300 THEN 0 WHEN seconds_in_bucket >= 300 AND seconds_in_bucket < 600 THEN 1 ELSE -1 END AS segment
    FROM trade_clean
    WINDOW w AS (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket, seq)
),
book_rv AS (
    SELECT stock_id, time_id,
           sqrt(coalesce(sum(log_return_wap1 * log_return_wap1), 0)) AS book_log_return_wap1_rv,
           sqrt(coalesce(sum(log_return_wap2 * log_return_wap2), 0)) AS book_log_return_wap2_rv,
           CASE WHEN count(*) FILTER (WHERE seconds_in_bucket >= 300) > 0 THEN sqrt(coalesce(sum(log_return_wap1 * log_return_wap1) FILTER (WHERE seconds_in_bucket >= 300), 0)) END AS book_last_300_log_return_wap1_rv,
           CASE WHEN count(*) FILTER (WHERE seconds_in_bucket >= 300) > 0 THEN sqrt(coalesce(sum(log_return_wap2 * log_return_wap2) FILTER (WHERE seconds_in_bucket >= 300), 0)) END AS book_last_300_log_return_wap2_rv
    FROM book_tick_rows GROUP BY stock_id, time_id
),
trade_rv AS (
    SELECT stock_id, time_id,
           sqrt(coalesce(sum(log_return * log_return), 0)) AS trade_log_return_rv,
           sqrt(coalesce(sum(seconds_diff * seconds_diff), 0)) AS trade_seconds_diff_rv,
           CASE WHEN count(*) FILTER (WHERE seconds_in_bucket >= 300) > 0 THEN sqrt(coalesce(sum(log_return * log_return) FILTER (WHERE seconds_in_bucket >= 300), 0)) END AS trade_last_300_log_return_rv,
           CASE WHEN count(*) FILTER (WHERE seconds_in_bucket >= 300) > 0 THEN sqrt(coalesce(sum(seconds_diff * seconds_diff) FILTER (WHERE seconds_in_bucket >= 300), 0)) END AS trade_last_300_seconds_diff_rv
    FROM trade_tick_rows GROUP BY stock_id, time_id
),
keyed AS (
    SELECT k.stock_id, k.time_id, b.book_log_return_wap1_rv, b.book_log_return_wap2_rv,
           t.trade_log_return_rv, t.trade_seconds_diff_rv,
           b.book_last_300_log_return_wap1_rv, b.book_last_300_log_return_wap2_rv,
           t.trade_last_300_log_return_rv, t.trade_last_300_seconds_diff_rv
    FROM (SELECT DISTINCT stock_id, time_id FROM train_targets) k
    LEFT JOIN book_rv b USING (stock_id, time_id)
    LEFT JOIN trade_rv t ON t.stock_id = k.stock_id AND t.time_id = k.time_id AND b.stock_id IS NOT NULL
)
SELECT stock_id,
    avg(book_log_return_wap1_rv) AS stock_id_book_log_return_wap1_rv_mean,
    stddev_samp(book_log_return_wap1_rv) AS stock_id_book_log_return_wap1_rv_std,
    CASE WHEN count(book_log_return_wap1_rv) < 3 THEN NULL WHEN var_pop(book_log_return_wap1_rv) = 0 THEN 0.0 ELSE skewness(book_log_return_wap1_rv) END AS stock_id_book_log_return_wap1_rv_skew,
    avg(book_log_return_wap2_rv) AS stock_id_book_log_return_wap2_rv_mean,
    stddev_samp(book_log_return_wap2_rv) AS stock_id_book_log_return_wap2_rv_std,
    CASE WHEN count(book_log_return_wap2_rv) < 3 THEN NULL WHEN var_pop(book_log_return_wap2_rv) = 0 THEN 0.0 ELSE skewness(book_log_return_wap2_rv) END AS stock_id_book_log_return_wap2_rv_skew,
    avg(trade_log_return_rv) AS stock_id_trade_log_return_rv_mean,
    stddev_samp(trade_log_return_rv) AS stock_id_trade_log_return_rv_std,
    CASE WHEN count(trade_log_return_rv) < 3 THEN NULL WHEN var_pop(trade_log_return_rv) = 0 THEN 0.0 ELSE skewness(trade_log_return_rv) END AS stock_id_trade_log_return_rv_skew,
    avg(trade_seconds_diff_rv) AS stock_id_trade_seconds_diff_rv_mean,
    stddev_samp(trade_seconds_diff_rv) AS stock_id_trade_seconds_diff_rv_std,
    CASE WHEN count(trade_seconds_diff_rv) < 3 THEN NULL WHEN var_pop(trade_seconds_diff_rv) = 0 THEN 0.0 ELSE skewness(trade_seconds_diff_rv) END AS stock_id_trade_seconds_diff_rv_skew,
    avg(book_last_300_log_return_wap1_rv) AS stock_id_book_last_300_log_return_wap1_rv_mean,
    stddev_samp(book_last_300_log_return_wap1_rv) AS stock_id_book_last_300_log_return_wap1_rv_std,
    CASE WHEN count(book_last_300_log_return_wap1_rv) < 3 THEN NULL WHEN var_pop(book_last_300_log_return_wap1_rv) = 0 THEN 0.0 ELSE skewness(book_last_300_log_return_wap1_rv) END AS stock_id_book_last_300_log_return_wap1_rv_skew,
    avg(book_last_300_log_return_wap2_rv) AS stock_id_book_last_300_log_return_wap2_rv_mean,
    stddev_samp(book_last_300_log_return_wap2_rv) AS stock_id_book_last_300_log_return_wap2_rv_std,
    CASE WHEN count(book_last_300_log_return_wap2_rv) < 3 THEN NULL WHEN var_pop(book_last_300_log_return_wap2_rv) = 0 THEN 0.0 ELSE skewness(book_last_300_log_return_wap2_rv) END AS stock_id_book_last_300_log_return_wap2_rv_skew,
    avg(trade_last_300_log_return_rv) AS stock_id_trade_last_300_log_return_rv_mean,
    stddev_samp(trade_last_300_log_return_rv) AS stock_id_trade_last_300_log_return_rv_std,
    CASE WHEN count(trade_last_300_log_return_rv) < 3 THEN NULL WHEN var_pop(trade_last_300_log_return_rv) = 0 THEN 0.0 ELSE skewness(trade_last_300_log_return_rv) END AS stock_id_trade_last_300_log_return_rv_skew,
    avg(trade_last_300_seconds_diff_rv) AS stock_id_trade_last_300_seconds_diff_rv_mean,
    stddev_samp(trade_last_300_seconds_diff_rv) AS stock_id_trade_last_300_seconds_diff_rv_std,
    CASE WHEN count(trade_last_300_seconds_diff_rv) < 3 THEN NULL WHEN var_pop(trade_last_300_seconds_diff_rv) = 0 THEN 0.0 ELSE skewness(trade_last_300_seconds_diff_rv) END AS stock_id_trade_last_300_seconds_diff_rv_skew
FROM keyed GROUP BY stock_id
