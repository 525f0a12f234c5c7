-- Per UTC day, cards holding at least 5% of that day's purchases, with their decline rate.
WITH d AS (SELECT *, CAST(timezone('UTC', ts) AS DATE) AS day FROM ({{authorize_sequential}})),
c AS (SELECT day, card_no, count(*) AS purchases,
             count(*) FILTER (WHERE status = 'ACCEPTED') AS accepted,
             count(*) FILTER (WHERE status = 'REJECTED') AS rejected
      FROM d GROUP BY day, card_no),
t AS (SELECT day, sum(purchases) AS total FROM c GROUP BY day)
SELECT c.day, c.card_no, c.purchases, CAST(c.purchases AS DOUBLE) / t.total AS share, c.accepted, c.rejected,
       CAST(c.rejected AS DOUBLE) / c.purchases AS decline_rate
FROM c JOIN t USING (day)
WHERE c.purchases >= t.total * 0.05
