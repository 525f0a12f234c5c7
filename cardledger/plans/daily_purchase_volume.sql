-- Purchases, decisions, accepted amount and active cards per UTC day.
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS purchases,
       count(*) FILTER (WHERE status = 'ACCEPTED') AS accepted,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'ACCEPTED'), 0) AS DECIMAL(18,2)) AS accepted_amount,
       count(*) FILTER (WHERE status = 'REJECTED') AS rejected, count(DISTINCT card_no) AS cards
FROM ({{authorize_sequential}}) GROUP BY 1
