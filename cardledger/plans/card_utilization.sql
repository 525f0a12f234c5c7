-- Share of its limit each complete card (limit above zero) uses after its accepted purchases.
WITH d AS ({{authorize_sequential}}),
last AS (SELECT card_no, arg_max(balance_after, seq) AS final FROM d GROUP BY card_no)
SELECT c.card_no, coalesce(last.final, c.balance) AS balance, c.credit_limit,
       CAST(coalesce(last.final, c.balance) AS DOUBLE) / CAST(c.credit_limit AS DOUBLE) AS utilization
FROM ({{list_cards}}) c LEFT JOIN last USING (card_no)
WHERE c.credit_limit > 0
