"""A plain Python, value-by-value reference implementation of the business rules, sharing no code with the library."""
