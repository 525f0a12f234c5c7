-- The streamed stage counts, drained, equal the batch stage counts.
SELECT * FROM ({{stage_audit}})
