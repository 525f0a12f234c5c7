-- The keyed log written and read back: one row per distinct seq of the purchase log.
SELECT id, card_no, amount, ts, seq FROM (SELECT DISTINCT ON (seq) * FROM purchase_log)
