"""Data sources and sinks: input tables, landing folders and stored tables."""
