-- The shop's unloaded order versions from the mark on.
WITH loaded AS (SELECT * FROM dw_orders WHERE source_system = 'shop'),
high_water AS (SELECT max(updated_at) AS mark FROM loaded)
SELECT DISTINCT s.*, (s.updated_at = mark) IS TRUE AS at_mark
FROM shop_orders s ANTI JOIN loaded USING (order_id, updated_at), high_water
WHERE mark IS NULL OR s.updated_at >= mark
