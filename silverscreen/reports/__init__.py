"""Read-only audits and statistics over the landing folder and the bronze tables."""
