"""Named jobs over whole tables: each takes ``(spark, root)`` and returns a DataFrame."""
