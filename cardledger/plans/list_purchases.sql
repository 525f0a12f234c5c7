-- All cards' histories flattened.
SELECT card_no, position, id, amount, ts, status FROM ({{build_purchase_history}})
