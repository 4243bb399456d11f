"""Multi-step jobs: refreshes, loads, exports and view publication."""
