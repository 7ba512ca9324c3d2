"""Column builders shared by the operators; all compile to JVM expressions."""
