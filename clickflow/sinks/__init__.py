"""Writers: managed tables, relational tables, text folders and batch-keyed tables."""
