"""Readers and writers: CSV, JSON Lines and text files, and raw CSV feed validation."""
