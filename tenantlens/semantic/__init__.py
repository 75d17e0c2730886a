"""Query a semantic model's tables using its relationships and named measures."""
