"""Column expressions: guarded casts, exact rounding and name hashing."""
