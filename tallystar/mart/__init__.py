"""The star schema: table definitions, constraints, full loads, and incremental merges."""
