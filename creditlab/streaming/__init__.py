"""Continuous versions of the landing, labelling, scoring and monitoring jobs."""
