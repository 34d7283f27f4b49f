"""Readers and writers of the line formats the jobs exchange."""
