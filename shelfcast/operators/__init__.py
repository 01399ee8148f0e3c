"""DataFrame operators: lookups, group statistics, positions, repair, encoding."""
