"""Load, check and monitor a data warehouse with PySpark."""
