"""Column expressions shared by the operators: money rounding, text, alert wording."""
