"""Sinks for files of a target size, catalog tables and tables that are updated in place."""
