"""Models learned from the crash tables with Spark ML."""
