"""Source-to-mart reconciliation, and source data audits that explain the discrepancies."""
