"""Data sources: landed Parquet tables, JSON pages and the remote paginated feed."""
