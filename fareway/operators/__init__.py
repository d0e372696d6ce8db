"""DataFrame operators: preparation, staging, dimensions, facts, interval measures, checks."""
