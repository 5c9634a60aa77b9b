"""Column expressions and Spark SQL expression text shared by the operators."""
