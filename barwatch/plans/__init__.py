"""Execution strategies that distribute work evenly across a cluster, regardless of key skew."""
