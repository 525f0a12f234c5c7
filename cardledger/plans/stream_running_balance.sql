-- The streaming balance state, drained, equals the batch balance updates.
SELECT * FROM ({{update_balances}})
