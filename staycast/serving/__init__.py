"""Model serving jobs over request tables: ID lookups, free-form feature records and validated listings."""
