-- Every daily load played out against every change, for each look-back.
WITH changes AS (
    SELECT DISTINCT change_id, changed_at, exported_at::DATE AS exported_on FROM partner_orders
),
loads AS (
    SELECT load_day, (SELECT max(changed_at) FROM changes WHERE exported_on < load_day) AS mark
    FROM (SELECT DISTINCT exported_on AS load_day FROM changes)
),
lookbacks AS (SELECT unnest([0, 1, 3, 7, 14, 30]) AS lookback_days),
reads AS (
    SELECT lookback_days, change_id, exported_on < load_day AS again
    FROM lookbacks, loads, changes
    WHERE exported_on <= load_day
      AND changed_at >= coalesce(mark - to_days(lookback_days), TIMESTAMP '-infinity')
)
SELECT lookback_days, (SELECT count(*) FROM changes) AS change_count,
       (SELECT count(*) FROM changes) - count(DISTINCT change_id) AS missed,
       count(*) FILTER (again) AS reread
FROM lookbacks LEFT JOIN reads USING (lookback_days)
GROUP BY lookback_days
