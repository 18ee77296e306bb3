"""Data sources and table storage."""
