"""Column expressions for times, names, validation rules, text fields, units and geometry."""
