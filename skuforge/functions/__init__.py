"""Column functions: text cleaning and vector arithmetic, as native Spark expressions."""
