"""Load exports into bronze, silver, gold and restricted tables."""
