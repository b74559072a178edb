"""DataFrame-to-DataFrame transformations. None of them reads or writes a data lake table.

Operators on order events expect typed events that may still contain duplicates from redelivery. Each operator
deduplicates its own input after filtering rows and pruning columns, reusing an existing shuffle where possible.

Operators are not always lazy: calling one may trigger Spark jobs to sample for hot groups or to materialize an
intermediate result that is read twice.
"""
