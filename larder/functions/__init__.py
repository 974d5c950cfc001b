"""Column functions: text keys, UTC dates and weeks, geography, JSON, exact rounding."""
