"""Data quality rules for records, pages, table columns and whole datasets."""
