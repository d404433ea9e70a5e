"""Utilities for starting, monitoring and awaiting streaming queries."""
