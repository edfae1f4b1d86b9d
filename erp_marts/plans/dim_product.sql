-- Product dimension: items with group, cost account, reporting group, brand and first property flag.
WITH brands AS (SELECT code, min(name) AS name FROM code_lookups WHERE kind = 'brand' GROUP BY code)
SELECT p.item_code, p.item_name, p.group_code, g.group_name, g.cost_account, g.report_group, p.brand_code,
  b.name AS brand_name, p.inventory_item, p.serial_managed, p.batch_managed,
  CAST(nullif(list_position(p.properties, 'Y'), 0) AS INTEGER) AS first_property
FROM products p LEFT JOIN item_groups g ON g.group_code = p.group_code
LEFT JOIN brands b ON b.code = CAST(p.brand_code AS VARCHAR)
