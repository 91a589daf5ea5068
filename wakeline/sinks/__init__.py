"""Output sinks: Parquet tables with atomic commits, topics and external stores."""
