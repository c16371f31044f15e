-- For files uploaded twice or more: rows added, removed, changed and unchanged by the latest upload.
WITH ranked AS (
  SELECT source_file, load_id,
         row_number() OVER (PARTITION BY source_file ORDER BY loaded_at DESC, load_id DESC) AS version
  FROM sales_loads),
pairs AS (
  SELECT source_file,
         max(CASE WHEN version = 1 THEN load_id END) AS current_load_id,
         max(CASE WHEN version = 2 THEN load_id END) AS previous_load_id
  FROM ranked WHERE version <= 2 GROUP BY source_file HAVING count(*) = 2),
rows_ AS (SELECT DISTINCT line_id, load_id, source_row, party_name, product_name, quantity, free_qty, selling_price
          FROM invoice_lines),
cur AS (SELECT p.source_file, r.* FROM pairs p JOIN rows_ r ON r.load_id = p.current_load_id),
prev AS (SELECT p.source_file, r.* FROM pairs p JOIN rows_ r ON r.load_id = p.previous_load_id),
both_ AS (
  SELECT coalesce(c.source_file, q.source_file) AS source_file, c.line_id AS c_id, q.line_id AS p_id,
         (c.party_name IS NOT DISTINCT FROM q.party_name AND c.product_name IS NOT DISTINCT FROM q.product_name
          AND c.quantity IS NOT DISTINCT FROM q.quantity AND c.free_qty IS NOT DISTINCT FROM q.free_qty
          AND c.selling_price IS NOT DISTINCT FROM q.selling_price) AS same
  FROM cur c FULL OUTER JOIN prev q ON c.source_file = q.source_file AND c.source_row = q.source_row)
SELECT p.source_file, p.current_load_id, p.previous_load_id,
       CAST(count(*) FILTER (WHERE b.p_id IS NULL AND b.c_id IS NOT NULL) AS BIGINT) AS added,
       CAST(count(*) FILTER (WHERE b.c_id IS NULL AND b.p_id IS NOT NULL) AS BIGINT) AS removed,
       CAST(count(*) FILTER (WHERE b.c_id IS NOT NULL AND b.p_id IS NOT NULL AND NOT b.same) AS BIGINT) AS changed,
       CAST(count(*) FILTER (WHERE b.c_id IS NOT NULL AND b.p_id IS NOT NULL AND b.same) AS BIGINT) AS same
FROM pairs p LEFT JOIN both_ b ON b.source_file = p.source_file
GROUP BY p.source_file, p.current_load_id, p.previous_load_id
