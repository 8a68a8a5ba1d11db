"""Reproducible synthetic deals and defects at any scale, for load-testing the cleaning job."""
