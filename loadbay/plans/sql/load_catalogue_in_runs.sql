-- Each article's newest listing, with the runs that saw the article and that listing first.
WITH runs AS (
    SELECT *, trim(article, ' ') AS sku,
           CASE WHEN exported_at < '2024-03-01' THEN 1
                WHEN exported_at < '2024-05-01' THEN 2 ELSE 3 END AS run
    FROM partner_listings LEFT JOIN partner_categories USING (category_id)
    WHERE trim(article, ' ') <> ''
)
SELECT sku, listing_id, nullif(trim(title, ' '), '') AS title, nullif(trim(brand, ' '), '') AS brand,
       nullif(trim(name, ' '), '') AS category,
       min(run) OVER (PARTITION BY sku) AS first_run, run AS last_run
FROM runs
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY listing_id DESC) = 1
