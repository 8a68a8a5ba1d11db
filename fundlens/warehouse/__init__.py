"""Loading, in-place updates and history tracking for the stored deal table."""
