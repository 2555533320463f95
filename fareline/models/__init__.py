"""Fare models built on Spark MLlib: features, training, evaluation and fare quotes."""
