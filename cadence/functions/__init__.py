"""Column expressions: UTC calendar labels, date patterns and canonical names."""
