"""Domain-agnostic DataFrame operators, parameterised by table and column names."""
