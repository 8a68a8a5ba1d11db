"""Fuzzy record matching and entity resolution."""
