"""Column-level building blocks: predicates and report-line rendering."""
