"""Batch jobs. Each job reads and writes lake tables and delegates transformations to ``operators``."""
