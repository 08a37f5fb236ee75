"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

Queries that write output also accept an ``output_dir``, which defaults to a scratch directory kept
for the lifetime of the application. Each module has a ``<module>_sql`` counterpart with an
unoptimised reference implementation in DuckDB SQL; the tests compare their results.
"""

AREAS = (
    "matching",
    "deliveries",
    "quality",
    "evaluation",
    "review",
    "reports",
    "rescue",
    "duplicates",
    "maintenance",
    "streams",
    "estimates",
    "learning",
)
