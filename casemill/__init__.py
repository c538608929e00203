"""Load, audit and analyse crime reports with Apache Spark."""
