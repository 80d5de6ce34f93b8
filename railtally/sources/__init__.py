"""Data sources and sinks: saved feed responses, landing directories and Parquet tables."""
