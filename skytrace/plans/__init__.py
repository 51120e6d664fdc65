"""Composed plans: the cleaned point table, block features and the whole
feature job, built from the operators as one lazy Spark plan."""
