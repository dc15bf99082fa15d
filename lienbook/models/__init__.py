"""Distributed regression models. Spark aggregates the rows; Python only solves a small linear system per iteration."""
