-- Errors of the forecast 'next volatility = this bucket's volatility', per stock and overall.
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
bucket_rv AS (
    SELECT stock_id, time_id, CAST(count(*) AS BIGINT) AS n_ticks,
           sqrt(coalesce(sum(log_return_wap1 * log_return_wap1), 0)) AS rv
    FROM ticks GROUP BY stock_id, time_id
),
labels AS (
    SELECT DISTINCT ON (stock_id, time_id) stock_id, time_id,
           CASE WHEN lower(CAST(target AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE target END AS target
    FROM train_targets
),
base AS (
    SELECT l.stock_id, l.target AS y, b.rv AS p,
           (l.target > 0 AND b.rv IS NOT NULL) AS scored,
           (l.target IS NULL OR l.target <= 0) AS skip
    FROM labels l LEFT JOIN bucket_rv b USING (stock_id, time_id)
),
per_stock AS (
    SELECT stock_id, CAST(count(*) FILTER (WHERE scored) AS BIGINT) AS n,
           sqrt(avg(((y - p) / y) ^ 2) FILTER (WHERE scored)) AS rmspe,
           sqrt(avg((y - p) ^ 2) FILTER (WHERE scored)) AS rmse,
           CAST(count(*) FILTER (WHERE skip) AS BIGINT) AS skipped
    FROM base GROUP BY stock_id
)
SELECT * FROM per_stock WHERE n > 0
UNION ALL
SELECT CAST(NULL AS BIGINT), CAST(count(*) FILTER (WHERE scored) AS BIGINT),
       sqrt(avg(((y - p) / y) ^ 2) FILTER (WHERE scored)), sqrt(avg((y - p) ^ 2) FILTER (WHERE scored)),
       CAST(count(*) FILTER (WHERE skip) AS BIGINT)
FROM base
