-- Each category with itself and all its ancestors.
WITH RECURSIVE paths AS (
    SELECT category_id, category_id AS ancestor_id, parent_id, name, [category_id] AS visited
    FROM partner_categories
    UNION ALL
    SELECT p.category_id, c.category_id, c.parent_id, c.name, list_append(visited, c.category_id)
    FROM paths p JOIN partner_categories c ON c.category_id = p.parent_id
    WHERE NOT list_contains(visited, c.category_id)
)
SELECT category_id, ancestor_id, (len(visited) - 1)::INTEGER AS distance, name AS ancestor_name,
       parent_id IS NULL AS ancestor_is_root
FROM paths
