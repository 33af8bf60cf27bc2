"""Column profiling jobs."""
