"""Composable DataFrame operators: relational reports, table maintenance, cleaning,
profiling, features, regression, classification and period series."""
