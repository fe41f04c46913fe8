"""DataFrame-to-DataFrame transformations.

``days`` refers to the daily records and ``stores`` to the store list, with the schemas defined in
:mod:`storepanel.sources.schemas`. Records of unlisted stores are excluded unless stated otherwise.
The data may be heavily skewed toward any single store, date or label.
"""
