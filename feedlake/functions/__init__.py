"""Column expressions for strings, timestamps and JSON. All of them run inside the JVM."""
