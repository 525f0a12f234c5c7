-- Purchases whose reason differs between fixed balances and sequential feedback.
SELECT s.id, s.card_no, s.seq, s.amount, n.reason AS snapshot_reason, s.reason AS sequential_reason,
       s.balance_before AS sequential_balance_before
FROM ({{authorize_sequential}}) s JOIN ({{authorize_purchases_snapshot}}) n USING (id)
WHERE s.reason <> n.reason
