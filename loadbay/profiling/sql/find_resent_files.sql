-- Each file with the least name that has the same lines.
WITH files AS (
    SELECT file_name, list(line ORDER BY line_no) AS content FROM outlet_files GROUP BY ALL
)
SELECT file_name, len(content) AS line_count,
       min(file_name) OVER (PARTITION BY content) AS original, original <> file_name AS is_resent
FROM files
