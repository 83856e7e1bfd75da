"""Column expressions shared by the operators: elapsed time, numeric parsing,
and distribution tails for p-values."""
