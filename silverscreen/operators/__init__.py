"""Reusable DataFrame operators: lineage, validation, joins, merges, ordering and clustering."""
