"""Table-level operators: conforming, joins, keys and links."""
