"""Column expressions for timestamp arithmetic, shared log definitions and value cleaning."""
