"""Batch jobs that move records from one layer to the next and keep tables up to date."""
