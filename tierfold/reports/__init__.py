"""Read-only reports on readings, summaries and the feed. Each takes and returns DataFrames."""
