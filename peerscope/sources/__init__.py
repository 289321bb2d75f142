"""Sources and sinks: declared-schema reads of landed tables, Parquet and CSV writes."""
