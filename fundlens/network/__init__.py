"""Investor networks built from shared funding rounds and portfolio companies."""
