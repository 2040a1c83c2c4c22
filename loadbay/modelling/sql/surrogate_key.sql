-- The key of each pair of order and article.
SELECT DISTINCT order_no, article,
       sha256('7:partner' || coalesce(length(order_no::VARCHAR) || ':' || order_no, '-1:')
                          || coalesce(length(article) || ':' || article, '-1:')) AS line_key
FROM partner_orders
