"""Usage analysis of reports and their models: used fields, unused fields and broken references."""
