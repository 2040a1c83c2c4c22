-- The values that the partner's tables refer to but do not hold.
WITH changes AS (SELECT DISTINCT * FROM partner_orders)
SELECT 'order_buyer' AS relation, buyer_id::VARCHAR AS missing_value, count(*) AS row_count
FROM changes ANTI JOIN partner_buyers USING (buyer_id)
WHERE buyer_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'order_article', trim(c.article, ' '), count(*)
FROM changes c ANTI JOIN partner_products p ON trim(p.article, ' ') = trim(c.article, ' ')
WHERE trim(c.article, ' ') <> '' GROUP BY ALL
UNION ALL
SELECT 'product_category', category_id::VARCHAR, count(*)
FROM partner_products ANTI JOIN partner_categories USING (category_id)
WHERE category_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'category_parent', c.parent_id::VARCHAR, count(*)
FROM partner_categories c ANTI JOIN partner_categories p ON p.category_id = c.parent_id
WHERE c.parent_id IS NOT NULL GROUP BY ALL
