"""Column expressions: task-name fields, JSON parameters, numeric coercion, time arithmetic."""
