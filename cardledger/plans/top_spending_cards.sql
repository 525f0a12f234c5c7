-- The ten cards with the largest accepted amount.
SELECT CAST(row_number() OVER (ORDER BY accepted_amount DESC, card_no) AS INTEGER) AS rank,
       card_no, accepted_amount, accepted
FROM (SELECT card_no, CAST(sum(amount) AS DECIMAL(18,2)) AS accepted_amount, count(*) AS accepted
      FROM ({{authorize_sequential}}) WHERE status = 'ACCEPTED' GROUP BY card_no)
ORDER BY rank LIMIT 10
