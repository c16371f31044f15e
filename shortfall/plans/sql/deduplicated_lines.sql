-- Each delivered sales line once.
SELECT DISTINCT line_id, load_id, source_file, source_row, invoice_no, invoice_date, party_name, product_name, quantity, free_qty, selling_price, batch_no, expiry, mrp, loaded_at FROM invoice_lines
