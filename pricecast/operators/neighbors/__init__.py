"""Nearest-neighbour joins that avoid all-pairs comparison, and k-NN voting on their results."""
