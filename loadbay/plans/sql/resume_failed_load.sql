-- The control table of five staging runs that lose and double nothing.
WITH changes AS (SELECT DISTINCT * FROM partner_orders),
runs (batch_id, since, until) AS (
    VALUES (1, TIMESTAMP '-infinity', TIMESTAMP '2024-02-01'), (2, '2024-02-01', '2024-04-01'),
           (3, '2024-04-01', '2024-04-01'), (4, '2024-04-01', '2024-06-01'),
           (5, '2024-06-01', 'infinity')
)
SELECT 'partner_orders' AS target, batch_id::BIGINT AS batch_id, max(exported_at) AS loaded_through,
       count(*) FILTER (exported_at >= since) AS loaded_rows, count(change_id) AS stored_rows
FROM runs LEFT JOIN changes ON exported_at < until
GROUP BY runs.batch_id
