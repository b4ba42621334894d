"""Column expressions shared by the operators (calendar keys, log positions, row keys)."""
