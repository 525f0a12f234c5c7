-- The drained service gives what the batch job gives.
{{process_purchase_requests}}
