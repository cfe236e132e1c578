"""Storage for job outputs and intermediate data. This package never deletes files."""
