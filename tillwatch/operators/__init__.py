"""DataFrame-to-DataFrame transformations; none of them writes a table."""
