"""Column builders: time arithmetic, text parsing and array algorithms."""
