"""Data sources: stored tables, text feeds, file listings and synthetic data generators."""
