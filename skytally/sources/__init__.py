"""Readers for tables, archives, the raw zone and the lookups."""
