"""File and table sources: CSV, JSON, Excel workbooks, catalog tables and paths, file inventories."""
