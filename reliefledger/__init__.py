"""A Spark warehouse of funded disaster-recovery projects: loads, facts, audits and reports."""

__version__ = "0.1.0"
