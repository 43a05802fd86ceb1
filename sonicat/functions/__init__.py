"""Column functions: dates, JSON records, message checks and text keys."""
