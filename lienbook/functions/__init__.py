"""Column expressions that use only Spark's built-in functions and behave the same with ANSI mode on or off."""
