"""Employee commit jobs: joins between two large tables skewed by a single hot key."""
