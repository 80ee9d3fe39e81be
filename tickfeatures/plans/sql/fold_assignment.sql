-- Fold 0-4 of each labelled bucket with a positive target: first 8 hex digits of md5('1024:{row_id}') mod 5.
WITH labels AS (
    SELECT DISTINCT ON (stock_id, time_id) stock_id, time_id,
           CASE WHEN lower(CAST(target AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE target END AS target
    FROM train_targets
)
SELECT stock_id, time_id,
       CAST(CAST(('0x' || substring(md5('1024:' || CAST(stock_id AS VARCHAR) || '-' || CAST(time_id AS VARCHAR)), 1, 8)) AS BIGINT) % 5 AS INTEGER) AS fold
FROM labels WHERE target > 0
