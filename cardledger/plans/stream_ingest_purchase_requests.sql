-- Valid requests, each request id once.
SELECT request_id, id, card_no, amount FROM ({{ingest_purchase_requests}})
