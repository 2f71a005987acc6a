"""Generic DataFrame operators: relational transforms, quality checks, graph and learning."""
