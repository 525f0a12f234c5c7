-- Requests (one per seq) admitted or refused with BAD_CARD or BAD_AMOUNT.
WITH r AS (SELECT DISTINCT ON (seq) * FROM purchase_requests),
b AS (
  SELECT *, regexp_full_match(coalesce(card_path, ''), '[0-9]{16}') AS path_ok,
         CASE WHEN length(amount_body) >= 2 AND starts_with(amount_body, '"') AND ends_with(amount_body, '"')
              THEN substr(amount_body, 2, length(amount_body) - 2) ELSE amount_body END AS body
  FROM r),
parts AS (
  SELECT *, regexp_full_match(coalesce(body, ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND body IS NOT NULL AS syntax,
         ltrim(regexp_extract(body, '^[+-]?([0-9]*)', 1) || regexp_extract(body, '^[+-]?[0-9]*\.([0-9]*)', 1), '0') AS sig,
         length(regexp_extract(body, '^[+-]?[0-9]*\.([0-9]*)', 1))
           - coalesce(TRY_CAST(nullif(regexp_extract(body, '[eE]([+-]?[0-9]+)$', 1), '') AS BIGINT), 0) AS scale
  FROM b),
checked AS (
  SELECT *, coalesce(syntax AND (sig = '' OR (scale - (length(sig) - length(rtrim(sig, '0'))) <= 2
                                             AND length(sig) - scale <= 16)), false) AS body_ok
  FROM parts)
SELECT seq, request_id, path_ok AND body_ok AS valid,
       CASE WHEN path_ok AND body_ok THEN card_path END AS card_no,
       CASE WHEN path_ok AND body_ok THEN
         CASE WHEN sig = '' THEN CAST(0 AS DECIMAL(18,2)) ELSE TRY_CAST(body AS DECIMAL(18,2)) END END AS amount,
       CASE WHEN NOT path_ok THEN 'BAD_CARD' WHEN NOT body_ok THEN 'BAD_AMOUNT' END AS error
FROM checked
