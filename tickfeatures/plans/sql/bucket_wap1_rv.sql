-- Snapshot count and level-1 realized volatility per bucket, over distinct-seq rows
-- ordered by seconds_in_bucket then seq; NaN and infinite prices count as missing.
WITH distinct_rows AS (
    SELECT *
    FROM (
        SELECT *, row_number() OVER (PARTITION BY stock_id, time_id, seq ORDER BY seconds_in_bucket) AS copy_no
        FROM book_train
    )
    WHERE copy_no = 1
),
clean AS (
    SELECT stock_id, time_id, seconds_in_bucket, seq,
           CASE WHEN lower(CAST(bid_price1 AS VARCHAR)) IN ('nan', '-nan', 'inf', '-inf', 'infinity', '-infinity') THEN NULL ELSE bid_price1 END AS bp1,
           CASE WHEN lower(CAST(ask_price1 AS VARCHAR)) IN ('nan', '-nan', 'inf', '-inf', 'infinity', '-infinity') THEN NULL ELSE ask_price1 END AS ap1,
           bid_size1 AS bs1, ask_size1 AS as1
    FROM distinct_rows
),
waps AS (
    SELECT *, (bp1 * as1 + ap1 * bs1) / NULLIF(bs1 + as1, 0) AS wap1
    FROM clean
),
returns AS (
    SELECT stock_id, time_id,
           CASE WHEN wap1 > 0 THEN ln(wap1) END
             - lag(CASE WHEN wap1 > 0 THEN ln(wap1) END)
                 OVER (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket, seq) AS r
    FROM waps
)
SELECT stock_id, time_id, CAST(count(*) AS BIGINT) AS n_ticks, sqrt(coalesce(sum(r * r), 0)) AS rv
FROM returns
GROUP BY stock_id, time_id
