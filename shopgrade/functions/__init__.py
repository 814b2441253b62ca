"""Column expressions shared by all operators. They use Spark's built-in functions only."""
