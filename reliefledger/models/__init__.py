"""Models for imputing missing project values, scoring risk, and comparing counties and disasters."""
