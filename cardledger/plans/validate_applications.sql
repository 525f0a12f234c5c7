-- Applications with validity, parsed limit and the refusal message.
WITH parts AS (
  SELECT *, regexp_full_match(coalesce(limit_text, ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND limit_text IS NOT NULL AS syntax,
         ltrim(regexp_extract(limit_text, '^[+-]?([0-9]*)', 1) || regexp_extract(limit_text, '^[+-]?[0-9]*\.([0-9]*)', 1), '0') AS sig,
         length(regexp_extract(limit_text, '^[+-]?[0-9]*\.([0-9]*)', 1))
           - coalesce(TRY_CAST(nullif(regexp_extract(limit_text, '[eE]([+-]?[0-9]+)$', 1), '') AS BIGINT), 0) AS scale
  FROM card_applications),
checked AS (
  SELECT *, coalesce(syntax AND (sig = '' OR (scale - (length(sig) - length(rtrim(sig, '0'))) <= 2
                                             AND length(sig) - scale <= 16)), false) AS valid
  FROM parts)
SELECT application_id, received_at, valid,
       CASE WHEN valid THEN CASE WHEN sig = '' THEN CAST(0 AS DECIMAL(18,2)) ELSE TRY_CAST(limit_text AS DECIMAL(18,2)) END END
         AS credit_limit,
       CASE WHEN NOT valid THEN 'Invalid limit' END AS error
FROM checked
