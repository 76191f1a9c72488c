"""Per-borrower feature families. Each returns one row per ``user_id``."""
