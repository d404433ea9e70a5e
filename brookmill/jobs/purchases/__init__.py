"""Purchase jobs: totals, rankings, exports and partitioned tables."""
