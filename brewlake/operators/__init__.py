"""Composable DataFrame operators: cleaning, aggregation, ordering and quality rules."""
