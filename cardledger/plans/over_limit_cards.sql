-- Cards whose replayed balance ends above their limit.
SELECT card_no, balance, credit_limit, CAST(balance - credit_limit AS DECIMAL(18,2)) AS excess FROM (
  SELECT card_no, arg_max(balance_after, seq) AS balance, arg_max(limit_after, seq) AS credit_limit
  FROM ({{replay_ledger}}) GROUP BY card_no)
WHERE balance > credit_limit
