"""Data sources and sinks: declared schemas, readers and restart-safe writers."""
