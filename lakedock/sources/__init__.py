"""Reading and writing: CSV dialects, sinks, per-delivery zones, stored tables and file handling."""
