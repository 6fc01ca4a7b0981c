"""Data quality profiling of raw records: rule checks, consistency checks, sketches and samples."""
