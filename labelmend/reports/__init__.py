"""Read-only reports on datasets, models and completed runs."""
