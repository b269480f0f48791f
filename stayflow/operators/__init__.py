"""Domain-agnostic DataFrame operators, designed for skewed data where one key holds a third of all rows."""
