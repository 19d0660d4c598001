"""Core DataFrame-to-DataFrame transformations. Operators do not depend on table names or paths."""
