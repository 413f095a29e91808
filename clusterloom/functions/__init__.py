"""Column expressions for vectors and for the service's text tokens."""
