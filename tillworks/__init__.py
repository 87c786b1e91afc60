"""PySpark jobs for an e-commerce analytics warehouse: ingestion, staging, modelling, data quality and reporting."""
