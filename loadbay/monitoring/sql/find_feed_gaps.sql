-- The ranges of change ids that the order log skips.
WITH changes AS (SELECT DISTINCT * FROM partner_orders),
neighbours AS (
    SELECT change_id, changed_at, lag(change_id) OVER w AS below,
           lag(changed_at) OVER w AS changed_before
    FROM changes WINDOW w AS (ORDER BY change_id)
)
SELECT below + 1 AS first_missing, change_id - 1 AS last_missing,
       change_id - 1 - below AS missing_count, changed_before, changed_at AS changed_after
FROM neighbours WHERE below + 1 < change_id
