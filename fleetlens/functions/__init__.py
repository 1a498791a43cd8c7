"""Column expressions shared by the operators: distance, text parsing, event time, ordering."""
