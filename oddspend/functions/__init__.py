"""Column expressions: functions that take columns, return a column, and never trigger a Spark job."""
