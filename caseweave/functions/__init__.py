"""Column expressions for timestamps, numbers and cohort labels."""
