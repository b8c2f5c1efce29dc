"""Column functions: JSON access, labels, calendar periods and report predicates."""
