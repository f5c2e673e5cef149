"""Data sinks: partition layouts and safe updates to existing tables."""
