"""Transformations that take DataFrames and return a DataFrame.

Unless a function's docstring specifies raw trips, a ``trips`` argument is the output of
``operators.trips.build_timed_trips`` or the stored cleaned trips: valid trips with a parsed pickup time.
A ``zoned`` argument also has the zone columns added by ``operators.trips.with_zone``.
"""
