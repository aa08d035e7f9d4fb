"""Column expressions for tokens, tree paths and timestamps."""
