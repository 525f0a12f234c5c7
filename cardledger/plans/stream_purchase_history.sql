-- The streamed history, read back, equals the batch history.
SELECT * FROM ({{build_purchase_history}})
