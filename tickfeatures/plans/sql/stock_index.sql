-- Dense index of the book's stocks in ascending id order, for stocks named by targets or requests.
WITH vocabulary AS (
    SELECT stock_id, CAST(row_number() OVER (ORDER BY stock_id) - 1 AS INTEGER) AS stock_id_idx
    FROM (SELECT DISTINCT stock_id FROM book_train WHERE stock_id IS NOT NULL)
),
named AS (SELECT stock_id FROM train_targets UNION SELECT stock_id FROM test_requests)
SELECT n.stock_id, v.stock_id_idx FROM named n LEFT JOIN vocabulary v USING (stock_id)
