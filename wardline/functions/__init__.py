"""Column expressions shared by the operators (missing codes, clinical scores)."""
