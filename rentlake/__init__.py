"""rentlake: batch and streaming analytics for a car-rental booking marketplace on Spark.

The package turns five raw delivery logs (sessions, searches, bookings,
cancellations, partners) into cleaned staging models, enriched intermediates,
dimensions and incrementally loaded facts; checks them with declarative
data-quality rules; and answers the marketplace's business questions
(funnels, partner revenue, cohort value, bot bursts, cancellation outliers,
governed business metrics) as DataFrame plans that Catalyst optimizes.

Layout:
    functions/  column-level helpers (flags, casing, rounding, hashing)
    operators/  reusable DataFrame operators (dedup, joins, range counts, stats)
    sources/    raw-table and CSV readers with declared schemas
    sinks/      table writers: full overwrite, keyed upsert, CSV export
    plans/      the models, analyses, metrics, marts, checks and jobs
    streaming/  Structured Streaming refreshes, alerts and monitors
"""

__version__ = "0.1.0"
