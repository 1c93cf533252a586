"""Data quality checks, audits and scorecards for the raw inputs, Silver and the stored mart."""
