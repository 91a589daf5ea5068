"""Data sources: Parquet tables, Kafka, JDBC and log folders."""
