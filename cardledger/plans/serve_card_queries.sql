-- Single-card read requests answered from the final state.
WITH l AS ({{latest_limits}}), b AS ({{latest_balances}}),
h AS (SELECT card_no, count(*) AS n FROM decision_log GROUP BY card_no),
q AS (
  SELECT q.query_id, q.route, l.credit_limit, b.balance, h.n,
         CASE q.route WHEN 'balance' THEN b.balance IS NOT NULL
                      WHEN 'limit' THEN l.credit_limit IS NOT NULL
                      WHEN 'card' THEN l.credit_limit IS NOT NULL AND b.balance IS NOT NULL
                      ELSE h.n IS NOT NULL OR (l.credit_limit IS NOT NULL AND b.balance IS NOT NULL) END AS found
  FROM card_queries q LEFT JOIN l ON l.card_no = q.card_path LEFT JOIN b ON b.card_no = q.card_path
       LEFT JOIN h ON h.card_no = q.card_path
  WHERE q.route IN ('balance', 'limit', 'card', 'purchases'))
SELECT query_id, route, found,
       CASE WHEN found AND route IN ('limit', 'card') THEN credit_limit END AS credit_limit,
       CASE WHEN found AND route IN ('balance', 'card') THEN balance END AS balance,
       CAST(CASE WHEN found AND route = 'purchases' THEN coalesce(n, 0) END AS BIGINT) AS purchase_count
FROM q
