"""Test helpers: input builders, row comparison, and a pure Python reference implementation of the loads."""
