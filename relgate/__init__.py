"""relgate: relational analytics and integrity enforcement on Spark DataFrames.

The library answers multi-table questions (entities reachable through a join
chain, leaders per group with ties, "for all" questions) and enforces key,
reference and business rules, either as audits over whole tables or as gates
that accept or reject whole batches of changes, in batch or streaming jobs.

Layout:
    sources/    reading extracts with declared schemas, change feeds, derived domains
    functions/  column helpers (calendar dates, text matching, decimal conformance)
    operators/  generic DataFrame operators (semi/anti joins, division, leaders,
                key and reference checks, guarded batch application)
    plans/      the four business domains and the order-table queries built on them
    streaming/  the same guards run continuously with Structured Streaming
"""

__version__ = "0.1.0"
