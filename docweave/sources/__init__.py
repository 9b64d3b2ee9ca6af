"""Readers of the service's tables and of the file area."""
