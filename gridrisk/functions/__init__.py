"""Column expressions used across the package; all run inside the JVM."""
