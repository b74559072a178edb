"""Column expressions. Their results never depend on the session's time zone or ANSI mode."""
