"""Utilities for splitting a job into materialized stages and estimating their size."""
