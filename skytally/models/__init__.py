"""Statistical models of delay."""
