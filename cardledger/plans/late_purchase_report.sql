-- Purchases stamped more than an hour before an earlier-arrived purchase of the same card.
WITH p AS (
  SELECT *, max(ts) OVER (PARTITION BY card_no ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS prior_max_ts
  FROM ({{dedupe_redeliveries}}))
SELECT id, card_no, seq, ts, prior_max_ts,
       CAST((epoch_us(prior_max_ts) - epoch_us(ts)) // 1000 AS BIGINT) AS lag_ms
FROM p WHERE epoch_us(prior_max_ts) - epoch_us(ts) > 3600000000
