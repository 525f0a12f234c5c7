-- Per route: requests, answered requests and the share that missed.
SELECT q.route, count(*) AS queries,
       count(*) FILTER (WHERE q.route IN ('all_cards', 'all_purchases') OR coalesce(s.found, false)) AS found,
       CAST(count(*) - count(*) FILTER (WHERE q.route IN ('all_cards', 'all_purchases') OR coalesce(s.found, false))
            AS DOUBLE) / count(*) AS miss_rate
FROM card_queries q LEFT JOIN ({{serve_card_queries}}) s USING (query_id)
GROUP BY q.route
