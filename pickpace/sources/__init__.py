"""Data sources and sinks: source schemas, extracts, views, stored tables and working directories."""
