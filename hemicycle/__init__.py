"""A change-data-capture warehouse of parliamentary votes on Apache Spark."""
