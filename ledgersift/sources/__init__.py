"""I/O for input tables, CSV feeds, output folders and persisted tables."""
