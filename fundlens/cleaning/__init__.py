"""Clean raw text rows into deduplicated, typed deals and report on dropped rows."""
