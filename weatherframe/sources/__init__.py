"""Data sources: input tables, file directories and the weather provider."""
