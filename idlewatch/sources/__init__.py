"""Readers and writers for rosters, ledgers, templates and stored state."""
