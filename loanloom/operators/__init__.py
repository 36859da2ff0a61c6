"""Domain-agnostic DataFrame operators that avoid skew by not sending an entire key or group to a single task."""
