"""Models that are fitted to accounts or scores."""
