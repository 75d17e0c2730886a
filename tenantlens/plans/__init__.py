"""Validated, ready-to-send API calls for refreshes, cache warm-ups, rebinds and model creation.

This package does not send requests. Each job writes its accepted calls to an `*_outbox` table,
to be processed by a client with the required credentials.
"""
