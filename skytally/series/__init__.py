"""The enriched flight fact table and the three daily delay series."""
