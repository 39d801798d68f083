"""Column expressions for exact arithmetic, text cleaning and dates. All of them run in the JVM."""
