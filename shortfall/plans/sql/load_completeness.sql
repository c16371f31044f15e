-- Per upload: declared and arrived rows, completeness, currency and duplicate deliveries.
WITH current_loads AS (
  SELECT load_id FROM (
    SELECT load_id, row_number() OVER (PARTITION BY source_file ORDER BY loaded_at DESC, load_id DESC) AS rn
    FROM sales_loads) WHERE rn = 1),
current_lines AS (
  SELECT DISTINCT * FROM invoice_lines WHERE load_id IN (SELECT load_id FROM current_loads)),
arrived AS (SELECT load_id, count(DISTINCT line_id) AS arrived_rows, count(*) AS delivered FROM invoice_lines GROUP BY load_id)
SELECT l.load_id, l.source_file, l.declared_rows,
       CAST(coalesce(a.arrived_rows, 0) AS BIGINT) AS arrived_rows,
       coalesce(a.arrived_rows, 0) = l.declared_rows AS complete,
       l.load_id IN (SELECT load_id FROM current_loads) AS is_current,
       CAST(coalesce(a.delivered, 0) - coalesce(a.arrived_rows, 0) AS BIGINT) AS duplicate_deliveries
FROM sales_loads l LEFT JOIN arrived a ON a.load_id = l.load_id
