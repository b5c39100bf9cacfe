"""Relational operators, cleaning rules, incremental-load steps and audits."""
