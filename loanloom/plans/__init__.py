"""Jobs that write and maintain the store: backfills, re-runs, merges and publishing."""
