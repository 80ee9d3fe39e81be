-- Distinct labelled buckets keyed by row id.
WITH labels AS (
    SELECT DISTINCT ON (stock_id, time_id) stock_id, time_id,
           CASE WHEN lower(CAST(target AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE target END AS target
    FROM train_targets
)
SELECT CAST(stock_id AS VARCHAR) || '-' || CAST(time_id AS VARCHAR) AS row_id, stock_id, time_id, target FROM labels
