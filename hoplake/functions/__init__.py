"""Column expressions. All of them are built-in Spark expressions and run in the JVM."""
