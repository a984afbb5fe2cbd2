FROM invoice_lines
