"""Health and living-standard indicators from approved data."""
