"""End-to-end planning jobs composed from the operators."""
