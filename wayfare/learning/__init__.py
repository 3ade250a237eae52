"""Feature preparation, mode classifiers and their evaluation (Spark MLlib)."""
