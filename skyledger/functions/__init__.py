"""Row-level expressions for parsing raw text, UTC date arithmetic, ratios and bucketing.

Every function takes and returns Spark SQL strings (a column name is the simplest case). The
results are composable and work with `selectExpr`, `where`, `F.expr` and `spark.sql`. They run
in the JVM, never raise on malformed values and do not depend on the session time zone.
"""
