"""DataFrame transformations. Their only writes are staged intermediate results."""
