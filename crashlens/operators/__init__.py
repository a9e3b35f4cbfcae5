"""Relational operators: ranking, pre-aggregated pair counts, duplicate removal."""
