"""Column expressions for raw cells, money, time and text. All run inside the JVM."""
