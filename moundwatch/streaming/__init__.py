"""Structured Streaming jobs that incrementally update tables as pitches, extracts, corrections and scores arrive."""
