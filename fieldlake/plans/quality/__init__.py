"""Data quality checks for keys, skip logic and cross-sheet consistency."""
