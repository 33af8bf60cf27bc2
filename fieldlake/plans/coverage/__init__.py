"""Coverage survey jobs: partner extracts, extract validation and the multi-step pipeline."""
