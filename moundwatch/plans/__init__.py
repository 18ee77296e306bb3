"""Batch jobs that compose the operators into pipeline stages and write their results."""
