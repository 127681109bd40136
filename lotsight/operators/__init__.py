"""Reusable DataFrame operators: newest-version dedup, ranking, grouping, profiles, star."""
