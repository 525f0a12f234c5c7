-- Per card after the full replay: final state, decision counts and amounts.
WITH r AS ({{replay_ledger}}),
last AS (SELECT card_no, balance_after, limit_after FROM (
  SELECT *, row_number() OVER (PARTITION BY card_no ORDER BY seq DESC) AS k FROM r) WHERE k = 1)
SELECT r.card_no, last.balance_after AS balance, last.limit_after AS credit_limit,
       count(*) FILTER (WHERE kind = 'purchase' AND reason = 'OK') AS accepted,
       CAST(coalesce(sum(amount) FILTER (WHERE kind = 'purchase' AND reason = 'OK'), 0) AS DECIMAL(18,2))
         AS accepted_amount,
       count(*) FILTER (WHERE kind = 'purchase' AND reason <> 'OK') AS rejected,
       CAST(coalesce(sum(amount) FILTER (WHERE kind = 'adjustment'), 0) AS DECIMAL(18,2)) AS adjustments_amount
FROM r JOIN last USING (card_no)
GROUP BY r.card_no, last.balance_after, last.limit_after
