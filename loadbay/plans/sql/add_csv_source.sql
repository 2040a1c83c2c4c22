-- Each receipt from its last valid line in the files with an acceptable header.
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
unquoted AS (
    SELECT file_name, line_no, names,
           [trim(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), ' ')
            FOR field IN fields] AS cells
    FROM records
    WHERE well_formed AND len(fields) = len(names)
      AND list_sort([n FOR n IN names IF n IN ('receipt', 'sold_on', 'sku', 'qty', 'amount')])
          = ['amount', 'qty', 'receipt', 'sku', 'sold_on']
),
named AS (
    SELECT file_name, line_no,
           cells[list_position(names, 'receipt')] AS receipt,
           cells[list_position(names, 'sold_on')] AS sold_on,
           cells[list_position(names, 'sku')] AS sku,
           cells[list_position(names, 'qty')] AS qty,
           cells[list_position(names, 'amount')] AS total
    FROM unquoted
)
SELECT receipt, try_cast(sold_on AS DATE) AS order_date, coalesce(product_key, '-1') AS product_key,
       try_cast(qty AS INTEGER) AS quantity, try_cast(total AS DECIMAL(18, 2)) AS amount,
       file_name, line_no
FROM named n LEFT JOIN dw_products p ON p.source_system = 'shop' AND p.sku = n.sku
WHERE receipt <> ''
  AND regexp_full_match(sold_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_cast(sold_on AS DATE) >= DATE '0001-01-01'
  AND regexp_full_match(qty, '[0-9]{1,9}')
  AND regexp_full_match(total, '-?[0-9]{1,12}([.][0-9]{1,2})?')
QUALIFY row_number() OVER (PARTITION BY receipt ORDER BY file_name DESC, line_no DESC) = 1
