"""Column expressions. All run in the JVM, and none raises on malformed values in ANSI mode."""
