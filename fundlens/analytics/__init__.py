"""Funding analytics on stored deals. Each row is one deal, and string comparisons are exact."""
