"""Partitioning and join strategies for skewed data, where one key may hold a large share of the rows."""
