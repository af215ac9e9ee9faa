"""Column expressions, and the few per-row helpers that run inside Arrow UDFs."""
