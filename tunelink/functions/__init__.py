"""Column expressions for titles, writers, codes and delimited lines. All of them run in the JVM."""
