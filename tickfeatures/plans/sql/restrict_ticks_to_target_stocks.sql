-- Book snapshots, as stored, of the stocks named by the training targets.
SELECT * FROM book_train WHERE stock_id IN (SELECT stock_id FROM train_targets)
