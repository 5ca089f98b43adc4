"""Readers and writers: input tables, the landing folder, result tables and the bar stores."""
