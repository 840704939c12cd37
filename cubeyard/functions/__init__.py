"""Column expressions. Arguments of type ``str`` are column names or SQL expressions."""
