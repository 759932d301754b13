"""cinerank: a collaborative-filtering movie recommender built on Spark DataFrames.

The package turns raw rating events, a movie catalogue, a factor model and a log
of stored title-search responses into clean tables, trained models, evaluations
and ranked, enriched recommendation lists.  Every operator is a function from
DataFrames to DataFrames; the session and all paths belong to the caller.

Layout:
    sources    declared schemas, table readers and writers, model storage
    functions  column expressions (validation, hashing, parsing, text)
    operators  table operators (cleaning, sampling, scoring, top-k, enrichment)
    plans      end-to-end jobs composed from the operators
    streaming  incremental versions of the ingestion and serving jobs
"""

__version__ = "0.1.0"
