"""Column expressions: text, numbers, dates and JSON. Each returns a Column and stays in the JVM."""
