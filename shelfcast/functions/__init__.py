"""Column expressions: parsing, the model's formula and error metrics. All run in the JVM."""
