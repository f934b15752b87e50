"""Readers and writers: raw topics, lookup tables and output stores."""
