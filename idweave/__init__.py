"""idweave: identity resolution on Spark DataFrames.

Observed links between identifiers (accounts, phones, mail addresses,
handsets, names, ...) become a weighted graph; connected groups of
identifiers become one profile each, keyed by a hash of the group's rarest
identifier.  Every step is a function from DataFrames to DataFrames, so the
pieces compose with ``DataFrame.transform`` and run unchanged on one machine
or a large cluster.
"""

from idweave.plans.resolve import resolve_identities

__all__ = ["resolve_identities"]
