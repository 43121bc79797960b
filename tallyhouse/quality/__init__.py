"""Constraints enforced by the jobs, and data quality audits of delivered and stored data."""
