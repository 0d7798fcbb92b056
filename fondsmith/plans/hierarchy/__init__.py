"""Jobs that operate on the record hierarchy."""
