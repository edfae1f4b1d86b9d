-- Warehouse dimension.
SELECT code AS whs_code, name AS whs_name FROM code_lookups WHERE kind = 'warehouse'
