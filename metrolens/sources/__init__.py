"""Table readers, writers and column checks."""
