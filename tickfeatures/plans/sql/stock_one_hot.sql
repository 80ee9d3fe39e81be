-- One-hot stock index vector of every distinct labelled bucket, all categories kept.
WITH vocabulary AS (
    SELECT stock_id, CAST(row_number() OVER (ORDER BY stock_id) - 1 AS INTEGER) AS stock_id_idx
    FROM (SELECT DISTINCT stock_id FROM book_train WHERE stock_id IS NOT NULL)
),
size AS (SELECT count(*) AS v FROM vocabulary),
keys AS (SELECT DISTINCT stock_id, time_id FROM train_targets)
SELECT k.stock_id, k.time_id,
       list_transform(range((SELECT v FROM size)), lambda i: CASE WHEN i = voc.stock_id_idx THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS one_hot
FROM keys k LEFT JOIN vocabulary voc USING (stock_id)
