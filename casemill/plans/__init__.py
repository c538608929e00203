"""Batch jobs that build, load, repair and audit the star schema."""
