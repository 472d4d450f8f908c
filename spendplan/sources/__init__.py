"""Reading and landing the raw tables."""
