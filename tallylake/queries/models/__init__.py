"""Model predictions compared with actual outcomes."""
