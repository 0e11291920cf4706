"""Data sources for lines and samples: topics, log files and exported tables."""
