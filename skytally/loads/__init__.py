"""Load raw zone data into tables and keep them up to date."""
