"""Column expressions and regular expressions shared by the operators."""
