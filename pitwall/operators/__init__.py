"""Reusable DataFrame operators: id assignment, first-per-key, null-safe joins,
get-or-create merges, order-dependent merges and the integrity audit."""
