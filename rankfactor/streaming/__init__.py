"""Structured Streaming jobs that keep graphs, rankings and models up to date."""
