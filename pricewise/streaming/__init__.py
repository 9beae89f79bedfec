"""Continuous jobs: CSV files landing in a folder, and the monthly change feed."""
