"""Column expressions. All of them run inside the JVM, and none raises an error on malformed values."""
