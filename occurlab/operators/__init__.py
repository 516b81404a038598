"""DataFrame -> DataFrame operators; each takes column names and keeps its work on Spark."""
