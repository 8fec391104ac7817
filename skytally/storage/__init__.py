"""Filesystem utilities that complement Spark's readers and writers."""
