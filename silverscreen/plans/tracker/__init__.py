"""Step tracker jobs: ingestion, silver load, repairs, maintenance and daily statistics."""
