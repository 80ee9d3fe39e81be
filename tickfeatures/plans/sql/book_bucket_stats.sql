-- Whole-bucket order-book statistics over distinct-seq snapshots ordered by second then seq.
WITH distinct_rows AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY stock_id, time_id, seq ORDER BY seconds_in_bucket) AS copy_no
        FROM book_train
    ) WHERE copy_no = 1
),
clean AS (
    SELECT stock_id, time_id, seconds_in_bucket, seq,
           CASE WHEN lower(CAST(bid_price1 AS VARCHAR)) IN ('nan', '-nan', 'inf', '-inf', 'infinity', '-infinity') THEN NULL ELSE bid_price1 END AS bp1, CASE WHEN lower(CAST(ask_price1 AS VARCHAR)) IN ('nan', '-nan', 'inf', '-inf', 'infinity', '-infinity') THEN NULL ELSE ask_price1 END AS ap1,
           CASE WHEN lower(CAST(bid_price2 AS VARCHAR)) IN ('nan', '-nan', 'inf', '-inf', 'infinity', '-infinity') THEN NULL ELSE bid_price2 END AS bp2, CASE WHEN lower(CAST(ask_price2 AS VARCHAR)) IN ('nan', '-nan', 'inf', '-inf', 'infinity', '-infinity') THEN NULL ELSE ask_price2 END AS ap2,
           bid_size1 AS bs1, ask_size1 AS as1, bid_size2 AS bs2, ask_size2 AS as2
    FROM distinct_rows
),
waps AS (
    SELECT *, (bp1 * as1 + ap1 * bs1) / NULLIF(bs1 + as1, 0) AS wap1,
              (bp2 * as2 + ap2 * bs2) / NULLIF(bs2 + as2, 0) AS wap2
    FROM clean
),
ticks AS (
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
)
SELECT stock_id, time_id,
    CAST(count(*) AS BIGINT) AS book_time_id_count,
    avg(wap1) AS book_wap1_mean,
    stddev_samp(wap1) AS book_wap1_std,
    max(wap1) - min(wap1) AS book_wap1_max_sub_min,
    avg(wap2) AS book_wap2_mean,
    stddev_samp(wap2) AS book_wap2_std,
    max(wap2) - min(wap2) AS book_wap2_max_sub_min,
    avg(log_return_wap1) AS book_log_return_wap1_mean,
    stddev_samp(log_return_wap1) AS book_log_return_wap1_std,
    coalesce(sum(abs(log_return_wap1)), 0) AS book_log_return_wap1_abs_sum,
    sqrt(coalesce(sum(log_return_wap1 * log_return_wap1), 0)) AS book_log_return_wap1_rv,
    avg(log_return_wap2) AS book_log_return_wap2_mean,
    stddev_samp(log_return_wap2) AS book_log_return_wap2_std,
    coalesce(sum(abs(log_return_wap2)), 0) AS book_log_return_wap2_abs_sum,
    sqrt(coalesce(sum(log_return_wap2 * log_return_wap2), 0)) AS book_log_return_wap2_rv,
    avg(wap_balance) AS book_wap_balance_mean,
    stddev_samp(wap_balance) AS book_wap_balance_std,
    coalesce(sum(abs(wap_balance)), 0) AS book_wap_balance_abs_sum,
    coalesce(sum(price_spread1), 0) AS book_price_spread1_sum,
    avg(price_spread1) AS book_price_spread1_mean,
    stddev_samp(price_spread1) AS book_price_spread1_std,
    coalesce(sum(price_spread2), 0) AS book_price_spread2_sum,
    avg(price_spread2) AS book_price_spread2_mean,
    stddev_samp(price_spread2) AS book_price_spread2_std,
    coalesce(sum(bid_spread), 0) AS book_bid_spread_sum,
    avg(bid_spread) AS book_bid_spread_mean,
    stddev_samp(bid_spread) AS book_bid_spread_std,
    coalesce(sum(ask_spread), 0) AS book_ask_spread_sum,
    avg(ask_spread) AS book_ask_spread_mean,
    stddev_samp(ask_spread) AS book_ask_spread_std,
    avg(bid_ask_spread) AS book_bid_ask_spread_mean,
    stddev_samp(bid_ask_spread) AS book_bid_ask_spread_std,
    coalesce(sum(abs(bid_ask_spread)), 0) AS book_bid_ask_spread_abs_sum,
    CAST(coalesce(sum(total_volume), 0) AS BIGINT) AS book_total_volume_sum,
    avg(total_volume) AS book_total_volume_mean,
    stddev_samp(total_volume) AS book_total_volume_std,
    avg(volume_imbalance) AS book_volume_imbalance_mean,
    stddev_samp(volume_imbalance) AS book_volume_imbalance_std,
    CAST(coalesce(sum(abs(volume_imbalance)), 0) AS BIGINT) AS book_volume_imbalance_abs_sum
FROM ticks
GROUP BY stock_id, time_id
