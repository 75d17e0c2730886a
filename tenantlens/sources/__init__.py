"""Readers for the raw metadata tables collected from a tenant, and for data files."""
