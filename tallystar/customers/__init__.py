"""Customer analytics: cross-system identity resolution, customer value and retention."""
