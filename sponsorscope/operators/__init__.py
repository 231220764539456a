"""General-purpose DataFrame operators that handle skewed keys and return exact results.

Percentiles, full rankings, connected components and the edit-distance join inspect their input to choose a plan.
They run Spark jobs eagerly and may write to scratch storage. The other operators are lazy.
"""
