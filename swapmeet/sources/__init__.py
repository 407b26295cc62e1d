"""Data sources and sinks: topics, stored collections and output tables."""
