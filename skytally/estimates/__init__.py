"""Sketches and samples for approximate queries on the flight table."""
