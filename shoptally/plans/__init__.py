"""The queries: reports, catalog, history, requests, master data and data quality."""
