-- Sales names equal to a cost name after cleaning, with the cost rows carrying them.
WITH current_loads AS (
  SELECT load_id FROM (
    SELECT load_id, row_number() OVER (PARTITION BY source_file ORDER BY loaded_at DESC, load_id DESC) AS rn
    FROM sales_loads) WHERE rn = 1),
current_lines AS (
  SELECT DISTINCT * FROM invoice_lines WHERE load_id IN (SELECT load_id FROM current_loads)),
c AS (SELECT upper(trim(product_name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS n FROM cost_entries),
s AS (SELECT DISTINCT upper(trim(product_name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS n FROM current_lines)
SELECT s.n AS name, count(*) AS cost_rows FROM s JOIN c ON c.n = s.n GROUP BY s.n
