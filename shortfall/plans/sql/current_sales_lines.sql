-- Lines of each file's latest upload, each line once.
WITH current_loads AS (
  SELECT load_id FROM (
    SELECT load_id, row_number() OVER (PARTITION BY source_file ORDER BY loaded_at DESC, load_id DESC) AS rn
    FROM sales_loads) WHERE rn = 1),
current_lines AS (
  SELECT DISTINCT * FROM invoice_lines WHERE load_id IN (SELECT load_id FROM current_loads))
SELECT line_id, load_id, source_file, source_row, invoice_no, invoice_date, party_name, product_name, quantity, free_qty, selling_price, batch_no, expiry, mrp, loaded_at FROM current_lines
