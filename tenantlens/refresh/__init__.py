"""Run model refreshes on stored tables and analyze their status polls."""
