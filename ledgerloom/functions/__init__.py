"""Row-level column expressions for validation and conversion, evaluated in the JVM."""
