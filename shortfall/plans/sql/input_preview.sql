-- First 60 raw rows of each input in sheet order.
WITH current_loads AS (
  SELECT load_id FROM (
    SELECT load_id, row_number() OVER (PARTITION BY source_file ORDER BY loaded_at DESC, load_id DESC) AS rn
    FROM sales_loads) WHERE rn = 1),
current_lines AS (
  SELECT DISTINCT * FROM invoice_lines WHERE load_id IN (SELECT load_id FROM current_loads)),
c AS (SELECT 'cost' AS input,
             row_number() OVER (ORDER BY source_file, source_row, cost_row_id) AS position,
             cost_row_id AS row_id, NULL::VARCHAR AS party_name, product_name, NULL::VARCHAR AS quantity,
             NULL::VARCHAR AS free_qty, purchase_price AS price, purchase_deal
      FROM cost_entries),
s AS (SELECT 'sales' AS input,
             row_number() OVER (ORDER BY source_file, source_row, line_id) AS position,
             line_id AS row_id, party_name, product_name, quantity, free_qty, selling_price AS price,
             NULL::VARCHAR AS purchase_deal
      FROM current_lines)
SELECT input, CAST(position AS INTEGER) AS position, row_id, party_name, product_name, quantity, free_qty, price,
       purchase_deal
FROM (SELECT * FROM c UNION ALL SELECT * FROM s) WHERE position <= 60
