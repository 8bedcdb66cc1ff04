"""Data sources and sinks: tables, topics and folders."""
