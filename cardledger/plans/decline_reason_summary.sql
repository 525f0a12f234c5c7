-- Purchases, amount and distinct cards per authorization reason.
SELECT reason, count(*) AS purchases, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS amount,
       count(DISTINCT card_no) AS cards
FROM ({{authorize_sequential}}) GROUP BY reason
