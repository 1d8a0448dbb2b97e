"""Reading and writing run-log tables."""
