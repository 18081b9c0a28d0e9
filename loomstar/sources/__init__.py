"""Sources: warehouse and report tables, XLSX workbooks and base64 uploads."""
