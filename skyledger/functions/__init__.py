"""Column expressions for headers, timestamps, names and sky coordinates; all run in the JVM."""
