"""Column expressions shared by the operators: money rounding, LIKE masks, strict parsing."""
