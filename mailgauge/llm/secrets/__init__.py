"""Finding and masking credentials in text, with built-in functions only."""
