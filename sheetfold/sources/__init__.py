"""Data sources and sinks: tables, files, databases and stores."""
