"""Column expressions for time arithmetic, exact means and reading quality."""
