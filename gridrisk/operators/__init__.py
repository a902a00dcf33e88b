"""Distributed building blocks: DataFrame in, DataFrame out."""
