"""Forum queries and write operations, implemented as DataFrame transformations."""
