-- Each source's mark and row counts.
WITH marked AS (
    SELECT source_system, updated_at, max(updated_at) OVER (PARTITION BY source_system) AS mark
    FROM dw_orders
    UNION ALL
    SELECT 'partner', NULL, NULL
)
SELECT source_system, max(mark) AS loaded_through, count(updated_at) AS loaded_rows,
       count(*) FILTER (updated_at = mark) AS rows_at_mark
FROM marked GROUP BY source_system
