"""Credit-risk reports over the loan book.

The book has one row per loan and month, so a window partitioned by loan is bounded by the number of snapshots. Data
grouped by customer or month is partially aggregated before the shuffle.
"""
