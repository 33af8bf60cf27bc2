"""The four built-in surveys. Declare a custom `Survey` in the same way, or load its column mappings from a table."""
