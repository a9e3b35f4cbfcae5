"""Analyses, data-quality jobs and the report job, as lazy DataFrame plans."""
