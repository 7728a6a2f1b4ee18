"""Readers and writers for raw text files, stored tables and report directories."""
