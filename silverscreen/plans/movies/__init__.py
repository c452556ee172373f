"""Movie catalogue jobs: ingestion, silver loads, updates and the gold table."""
