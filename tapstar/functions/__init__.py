"""Column expressions built only from Spark built-in functions. Unparseable text returns null instead of raising."""
