"""Derived features that extend the gold table. All are point-in-time correct: later snapshots never affect earlier rows."""
