"""Storage and memory usage of semantic models, derived from the engine's storage views."""
