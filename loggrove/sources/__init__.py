"""Log document sources, and table storage with atomic writes."""
