"""Graph algorithms over many graphs at once."""
