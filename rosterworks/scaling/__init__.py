"""Skew-tolerant joins, windows, quantiles and graph traversals.

These modules are domain-agnostic and scale even when one key holds a third of the rows. All skew
handling lives here, so the jobs built on them only need to express business logic.
"""
