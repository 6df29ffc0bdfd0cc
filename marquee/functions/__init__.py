"""Column expressions. All except ``title_case`` use built-in Spark functions and run in the JVM."""
