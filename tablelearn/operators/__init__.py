"""Reusable operators from DataFrame to DataFrame (or to a small fitted model)."""
