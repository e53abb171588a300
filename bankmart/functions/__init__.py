"""Column expressions shared by the operators: parsing, money arithmetic and report periods."""
