"""Row-level transformations and predicates.

Most functions here take and return Spark SQL expression strings. This lets the same logic be used on a column, inside
an array lambda or in a SQL statement, and sends a whole expression to Spark in one call instead of one per operator.
"""
