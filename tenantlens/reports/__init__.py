"""Flatten report definitions into tables of pages, visuals, filters and fields."""
