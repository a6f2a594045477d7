"""Domain-independent DataFrame operators: ordering, joins, imputation, encoding and sampling."""
