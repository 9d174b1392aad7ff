"""Hospital patient-experience analytics on Spark: load, model, audit, report and explain survey results."""

__version__ = "0.1.0"
