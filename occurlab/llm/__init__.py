"""Training-data preparation on Spark: scoring, cleaning, deduplicating, mixing and packing text."""
