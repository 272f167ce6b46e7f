"""Column expressions. All use Spark built-ins, so they run in generated JVM code."""
