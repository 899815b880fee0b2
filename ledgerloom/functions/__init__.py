"""Column expressions for exact numbers, strict JSON, text lines, addresses and content IDs."""
