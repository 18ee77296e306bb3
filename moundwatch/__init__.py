"""Pitch-by-pitch fatigue detection on Spark: ingestion, window features, models, reports and streaming jobs."""

__version__ = "0.1.0"
