-- Department and reporting group per product: the item's own rule first, else its group's, field by field.
SELECT p.item_code, coalesce(i.department, g.department) AS department, coalesce(i.new_group, g.new_group) AS new_group
FROM products p
LEFT JOIN item_groups ig ON ig.group_code = p.group_code
LEFT JOIN (SELECT match_key, max(department) AS department, max(new_group) AS new_group
           FROM category_overrides WHERE level = 'item' GROUP BY match_key) i ON i.match_key = p.item_code
LEFT JOIN (SELECT match_key, max(department) AS department, max(new_group) AS new_group
           FROM category_overrides WHERE level = 'group' GROUP BY match_key) g ON g.match_key = ig.group_name
