-- The scoring requests as given.
SELECT row_id, stock_id, time_id FROM test_requests
