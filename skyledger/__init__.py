"""Historical air-attack analytics on Spark, by oblast and calendar day."""

__version__ = "0.1.0"
