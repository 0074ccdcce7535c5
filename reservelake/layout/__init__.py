"""Rewrite data to optimize file size and sort order. Source files are always left in place."""
