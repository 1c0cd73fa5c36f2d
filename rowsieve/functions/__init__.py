"""Column expressions for parsing, text cleaning, monetary amounts and deterministic randomness."""
