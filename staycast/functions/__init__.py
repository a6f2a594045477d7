"""Scalar expression builders that take and return Spark SQL expression strings.

Use them in `selectExpr`, `where` or `F.expr`: `listings.selectExpr(f"{parse_money('price')} AS price")`. They
compile to built-in expressions only. With SQL strings, an 80-column projection needs one JVM call per column,
whereas the `Column` API needs dozens.
"""
