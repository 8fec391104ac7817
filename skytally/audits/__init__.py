"""Data-quality checks on raw files, deliveries and lookups."""
