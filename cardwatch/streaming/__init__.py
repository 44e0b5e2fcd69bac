"""Structured Streaming jobs with keyed state kept in epoch-versioned tables (see ``epochs``)."""
