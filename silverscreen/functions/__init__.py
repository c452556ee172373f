"""Column expressions for type conversions, JSON parsing, movie documents and tracker readings."""
