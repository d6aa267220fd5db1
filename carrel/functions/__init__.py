"""Column expressions shared by the operators: times, field rules, identifiers."""
