"""Builders for Spark SQL expression strings, for use with `selectExpr`, `where` or `F.expr`."""
