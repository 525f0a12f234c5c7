-- The streaming ledger, drained, equals the batch replay.
SELECT * FROM ({{replay_ledger}})
