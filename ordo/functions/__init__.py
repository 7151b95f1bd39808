"""Column expressions for model codes, presence tests and day keys."""
