"""Column expressions for text, clocks and page readings. All of them run in the JVM."""
