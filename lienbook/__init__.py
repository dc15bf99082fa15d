"""A mortgage performance warehouse and default study on PySpark."""
