"""Models trained on the change log."""
