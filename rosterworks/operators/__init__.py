"""DataFrame transformations that build the published star schema from the raw roster.

Each is a function from DataFrame to DataFrame and composes with ``DataFrame.transform``. Column
names, rules and bin edges are parameters with defaults for the standard roster.
"""
