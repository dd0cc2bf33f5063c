"""Data sources: landed workbooks and goal files, and the postal service."""
