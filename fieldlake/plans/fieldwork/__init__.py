"""Reports for fieldwork supervisors."""
