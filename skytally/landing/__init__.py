"""Ingestion of downloaded files into the raw zone."""
