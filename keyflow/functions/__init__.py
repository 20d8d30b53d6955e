"""Column helpers and the Python UDF surface."""
