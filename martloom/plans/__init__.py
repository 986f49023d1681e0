"""The shop's business logic, expressed as DataFrame transformations. This package does not write any tables."""
