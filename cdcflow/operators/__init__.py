"""Generic DataFrame operators with no campaign-specific logic."""
