"""Output datasets and table writers."""
