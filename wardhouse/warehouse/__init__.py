"""Source tables, models, rules and reconciliations for the order warehouse."""
