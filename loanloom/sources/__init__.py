"""Feed readers, and readers and writers for the stored tables."""
