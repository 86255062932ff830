"""Audit the raw tables for constraint violations and cross-table inconsistencies."""
