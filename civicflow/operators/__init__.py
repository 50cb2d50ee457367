"""Reusable DataFrame operators: segmentation, joins, per-key windows, search, documents."""
