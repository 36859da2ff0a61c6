"""Feature profiling: exact descriptive statistics for gold, and approximate sketches for the larger tables."""
