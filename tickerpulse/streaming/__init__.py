"""Structured Streaming jobs and utilities to run, finalize and resume them."""
