"""Response-rate rankings, scorecards and dashboard tables computed from the star schema."""
