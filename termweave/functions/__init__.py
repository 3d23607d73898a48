"""Column expressions for text, vectors and JSON Lines. All expressions run in the JVM."""
