"""Data quality metrics for deals, and detection and repair of suspect values."""
