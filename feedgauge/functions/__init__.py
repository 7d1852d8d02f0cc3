"""Native Spark column expressions. All are independent of the session time zone."""
