"""Reusable ``DataFrame -> DataFrame`` steps; they take column names and rules as arguments."""
