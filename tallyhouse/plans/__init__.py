"""Logical plans of the warehouse: staging, dimensions, facts, reports and audits."""
