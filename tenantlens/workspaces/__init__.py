"""Workspaces: their items, members and connections, and the capacities they run on."""
