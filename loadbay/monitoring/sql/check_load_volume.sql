-- Each day's changes against the median of the 14 days before.
WITH counts AS (
    SELECT exported_at::DATE AS export_date, count(DISTINCT change_id) AS n
    FROM partner_orders GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(min(export_date), max(export_date), INTERVAL 1 DAY))::DATE
        AS export_date
    FROM counts
),
compared AS (
    SELECT export_date, coalesce(n, 0) AS change_count,
           CASE WHEN count(*) OVER w = 14 THEN median(coalesce(n, 0)) OVER w END AS baseline
    FROM calendar LEFT JOIN counts USING (export_date)
    WINDOW w AS (ORDER BY export_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN change_count < baseline / 2 THEN 'low'
               WHEN change_count > baseline * 1.5 THEN 'high'
               WHEN baseline IS NOT NULL THEN 'ok' END AS flag
FROM compared
