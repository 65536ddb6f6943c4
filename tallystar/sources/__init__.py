"""Table definitions for the operational source systems, and adapters to a common schema."""
