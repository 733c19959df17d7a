"""Trade indicators computed from flows."""
