-- Second-half book volatility against the group just before it in (time_id, segment) order within the stock.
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
),
halves AS (
    SELECT stock_id, time_id, segment,
           sqrt(coalesce(sum(log_return_wap1 * log_return_wap1), 0)) AS rv_0,
           sqrt(coalesce(sum(log_return_wap2 * log_return_wap2), 0)) AS rv_1
    FROM ticks GROUP BY stock_id, time_id, segment
),
ordered AS (
    SELECT *,
           lag(rv_0) OVER (PARTITION BY stock_id ORDER BY time_id, segment) AS prev_0,
           lag(rv_1) OVER (PARTITION BY stock_id ORDER BY time_id, segment) AS prev_1
    FROM halves
)
SELECT stock_id, time_id,
       rv_0 - prev_0 AS book_log_return_wap1_rv_diff,
       (rv_0 - prev_0) / (prev_0 + 0.000001) AS book_log_return_wap1_rv_pct_change,
       rv_1 - prev_1 AS book_log_return_wap2_rv_diff,
       (rv_1 - prev_1) / (prev_1 + 0.000001) AS book_log_return_wap2_rv_pct_change
FROM ordered WHERE segment = 1
