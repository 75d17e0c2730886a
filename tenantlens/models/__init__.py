"""Semantic models: their catalogs, files, measures, relationships, roles and synonyms."""
