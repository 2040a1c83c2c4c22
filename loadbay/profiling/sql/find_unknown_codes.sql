-- The partner's states that are no status of any fact.
WITH coded AS (SELECT *, lower(trim(state, ' ')) AS code FROM partner_orders)
SELECT code, count(DISTINCT change_id) AS change_count, count(DISTINCT order_no) AS order_count,
       count(DISTINCT state) AS spellings, min(exported_at) AS first_seen,
       max(exported_at) AS last_seen
FROM coded ANTI JOIN dw_orders ON status = code
WHERE code <> ''
GROUP BY code
