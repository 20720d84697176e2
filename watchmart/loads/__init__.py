"""Incremental batch loads into tables: appends, upserts, restatements and change history."""
