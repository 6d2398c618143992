"""I/O for input tables, CSV exports, persisted results and the shared scratch directory."""
