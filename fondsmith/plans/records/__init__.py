"""Table conversion, schema profiling and versioning for record documents."""
