"""Reusable DataFrame operators: projections, filters, joins, audits, mirrors."""
