"""Column expressions that take column names or SQL fragments and are evaluated in the JVM."""
