"""Data sources and sinks: snapshots, the web service, files, tables and databases."""
