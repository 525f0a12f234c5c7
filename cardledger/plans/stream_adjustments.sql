-- Accepted live decisions, one per id, as PURCHASE adjustments.
SELECT source_id, card_no, amount, ts, type FROM ({{post_accepted_purchases}})
