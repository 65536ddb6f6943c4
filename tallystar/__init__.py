"""Tallystar: a sales data mart on Apache Spark.

It consolidates sales from independent operational systems into one star schema, reports on that
schema and reconciles it against the source systems.
"""

__version__ = "0.1.0"
