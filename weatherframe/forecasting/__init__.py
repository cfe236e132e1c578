"""Training, scoring and comparing the forecast models with MLlib."""
