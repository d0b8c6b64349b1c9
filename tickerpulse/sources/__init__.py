"""Data sources and sinks: topics, CSV folders and result tables."""
