"""Common Spark utilities: session setup, shared storage, and skew-safe joins and row numbering."""
