"""Data sources and sinks: catalogue tables, sheet folders and run outputs."""
