"""Profiles, audits and validations that report data quality issues and the effects of cleaning."""
