"""Readers for the input tables and files, each with an explicit schema."""
