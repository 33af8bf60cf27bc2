"""Ingest landed exports: read the files and validate their headers against column maps and table schemas."""
