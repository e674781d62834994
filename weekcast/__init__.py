"""weekcast: weekly demand forecasting and driver analysis on Spark.

The package turns raw weekly deliveries of many series (product x region) into a
clean panel, builds lag, rolling and seasonal features, scores per-horizon tree
ensembles, measures forecast accuracy and explains demand with exact tree
attributions, permutation importance and phi-K association.

Layout:
    functions/  Column-level helpers (safe ratios, week folding, text parsing).
    sources/    Readers and writers: deliveries, workbooks, submissions, CSV.
    operators/  DataFrame -> DataFrame building blocks.
    plans/      Whole jobs taking (spark, data_dir), one per published query.
    streaming/  Structured Streaming versions of the ingest and refresh jobs.
"""

__version__ = "0.1.0"
