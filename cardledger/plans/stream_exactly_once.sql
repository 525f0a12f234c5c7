-- Exactly the accepted ids once each, whatever the stops.
SELECT source_id, card_no, amount, ts, type FROM ({{post_accepted_purchases}})
