"""DataFrame-to-DataFrame operators: relational, set, join, ordering,
linear algebra, text and caller-supplied functions."""
