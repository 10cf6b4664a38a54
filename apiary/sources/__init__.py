"""Loading tables, raw CSV lines and JSON records; storing state, models and run history."""
