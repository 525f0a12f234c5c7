-- Each purchase id once.
SELECT id, card_no, amount, ts FROM ({{dedupe_redeliveries}})
