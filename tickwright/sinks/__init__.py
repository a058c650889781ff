"""Writers: catalog tables (append, replace, keyed upsert, day partitions) and keyed CSV export."""
