"""Reading, validating and writing the raw tables."""
