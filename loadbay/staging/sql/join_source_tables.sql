-- Each order change with its buyer's and its article's current record.
WITH changes AS (SELECT DISTINCT * FROM partner_orders),
buyers AS (
    SELECT * FROM partner_buyers
    WHERE buyer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY buyer_id ORDER BY changed_at DESC, change_id DESC) = 1
),
listings AS (
    SELECT trim(article, ' ') AS sku, listing_id, nullif(trim(title, ' '), '') AS title,
           nullif(trim(brand, ' '), '') AS brand, nullif(trim(name, ' '), '') AS category_name
    FROM partner_products LEFT JOIN partner_categories USING (category_id)
    WHERE trim(article, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY trim(article, ' ') ORDER BY listing_id DESC) = 1
)
SELECT c.change_id, order_no, c.buyer_id, nullif(trim(c.article, ' '), '') AS article,
       nullif(trim(full_name, ' '), '') AS full_name, nullif(trim(town, ' '), '') AS town,
       listing_id, title, brand, category_name
FROM changes c
LEFT JOIN buyers b ON b.buyer_id = c.buyer_id
LEFT JOIN listings ON sku = trim(c.article, ' ')
