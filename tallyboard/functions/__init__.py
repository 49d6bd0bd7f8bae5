"""Column expressions for cleaning text, dates and numbers. All use Spark built-ins and tolerate malformed input."""
