"""Table-level operators: loads, joins, aggregates, documents and audits."""
