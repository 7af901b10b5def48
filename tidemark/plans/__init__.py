"""Jobs over the input tables, one module per domain."""
