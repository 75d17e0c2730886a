"""Lakehouse inventory, file ingestion and table compaction."""
