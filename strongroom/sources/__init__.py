"""Data sources: named raw tables, their declared schemas, and order feed files."""
