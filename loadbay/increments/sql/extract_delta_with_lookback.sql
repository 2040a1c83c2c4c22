-- The shop's order versions from 30 days before the mark on that are newer than the stored ones.
WITH loaded AS (SELECT * FROM dw_orders WHERE source_system = 'shop'),
high_water AS (SELECT max(updated_at) AS mark FROM loaded)
SELECT DISTINCT s.*, (s.updated_at < mark) IS TRUE AS before_mark
FROM shop_orders s
ANTI JOIN loaded l ON l.order_id = s.order_id AND l.updated_at >= s.updated_at, high_water
WHERE mark IS NULL OR s.updated_at >= mark - INTERVAL 30 DAY
