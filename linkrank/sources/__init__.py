"""Stored tables, the 13-line text export, saved rank state, sinks and versioned tables."""
