"""tickwright: daily market-price ELT and analytics as Spark DataFrame jobs.

The package lands vendor price bars, loads each landing file once with
lineage, deduplicates overlapping deliveries, keeps type-2 company history,
builds a star schema (company and date dimensions, daily price fact) with
point-in-time joins, checks data quality and answers return and volatility
questions.  Everything is expressed with the DataFrame API so Catalyst can
prune, push down and plan the shuffles.

Layout:
    functions/  column expressions (cleaning, keys, rounding, calendar parts)
    sources/    table readers, HTML listing pages, object-store listings,
                landing files and the append-only raw table
    operators/  DataFrame -> DataFrame building blocks (staging, SCD2,
                point-in-time joins, marts, quality checks, analytics)
    plans/      jobs that compose operators over a warehouse folder
    streaming/  Structured Streaming forms of the load and deduplication
"""

__version__ = "0.1.0"
