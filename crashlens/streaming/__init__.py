"""Structured Streaming versions of selected analyses."""
