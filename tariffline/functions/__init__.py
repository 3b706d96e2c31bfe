"""Column expressions: pure functions from columns to columns, usable in any plan."""
