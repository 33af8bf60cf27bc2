"""Reviewed loads: stage an export as files for manual review, then append the new records."""
