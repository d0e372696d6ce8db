"""fareway: a Spark-native warehouse and analytics toolkit for city taxi-trip records.

The package turns raw meter records and a zone lookup into prepared trips, stages the
prepared text export into typed rows, builds a star schema (eight dimensions, a trip
fact and a daily zone-vendor snapshot with peak-concurrency measures), validates it,
and answers roll-up, slice, dice, pivot, Pareto, drill-through, reconciliation and
period-comparison questions. Every step is a DataFrame-in, DataFrame-out function so
that Catalyst plans the whole pipeline and the work runs distributed on Spark.

Layout:
    functions/  column expressions (text parsing, calendar keys, code maps)
    sources/    readers, writers, the CSV export and the versioned warehouse store
    operators/  preparation, staging, dimensions, facts, interval measures, checks
    plans/      composed jobs: warehouse build, analytical queries, reports
    streaming/  Structured Streaming variants of preparation, staging and the snapshot
"""

__version__ = "0.1.0"
