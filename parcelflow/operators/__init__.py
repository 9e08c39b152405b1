"""Generic DataFrame operators: version choice, code filters, quality checks."""
