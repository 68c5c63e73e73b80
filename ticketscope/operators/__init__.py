"""Reusable distributed building blocks: roll-ups, ranks, numbering, sessions, quality rules, merges."""
