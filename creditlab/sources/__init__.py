"""Readers of the warehouse tables and parsers of uploaded CSV text."""
