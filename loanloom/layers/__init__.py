"""Bronze, silver and gold layer logic, implemented as DataFrame transformations over any number of snapshots."""
