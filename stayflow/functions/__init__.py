"""Business rules as native column expressions. All data arguments accept a Column or a column name."""
