"""Column expressions for dates, money and names. All of them run inside the JVM."""
