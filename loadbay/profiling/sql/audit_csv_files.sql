-- Each file's header faults and its counts of lines.
WITH headers AS (
    SELECT file_name, min(line_no) AS header_no,
           [lower(trim(name, ' '))
            FOR name IN string_split(regexp_replace(arg_min(line, line_no), '^\x{FEFF}', ''), ',')
           ] AS names
    FROM outlet_files GROUP BY file_name
),
records AS (
    SELECT file_name, line_no, line, names,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') AS well_formed,
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields
    FROM outlet_files JOIN headers USING (file_name)
    WHERE line_no <> header_no
),
counts AS (
    SELECT file_name, count(*) AS total, count(*) FILTER (line = '') AS empty,
           count(*) FILTER (line <> '' AND well_formed AND len(fields) = len(names)) AS good
    FROM records GROUP BY file_name
),
layout AS (SELECT ['amount', 'note', 'qty', 'receipt', 'sku', 'sold_on'] AS agreed)
SELECT file_name,
       array_to_string([n FOR n IN agreed IF n NOT IN names], ',') AS missing_columns,
       array_to_string([n FOR n IN sorted IF n NOT IN agreed], ',') AS extra_columns,
       array_to_string([n FOR n IN sorted IF len([m FOR m IN names IF m = n]) > 1], ',')
           AS repeated_columns,
       coalesce(empty, 0) AS empty_lines, coalesce(good, 0) AS good_lines,
       coalesce(total - empty - good, 0) AS bad_lines
FROM (SELECT *, list_sort(list_distinct(names)) AS sorted FROM headers, layout)
LEFT JOIN counts USING (file_name)
