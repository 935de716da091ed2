"""Column functions. Their inputs are column names or SQL expressions, as in ``selectExpr``."""
