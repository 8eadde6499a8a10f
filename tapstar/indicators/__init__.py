"""Indicators computed from the star schema.

Validations exclude paper tickets, fare evasion and exits, so every metric here understates traffic.

Fact tables are always pre-aggregated to an indicator's grain before any join or window. This avoids skew:
a hub station with a third of the rows is reduced to at most one row per day, like any other station.
"""
