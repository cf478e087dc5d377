"""Readers for the observation logs, price tables and landed API pages,
and writers for the tables the jobs maintain."""
