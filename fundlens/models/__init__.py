"""Models trained on stored deals, each evaluated with a time-based train/test split."""
