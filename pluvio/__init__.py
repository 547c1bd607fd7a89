"""pluvio: weather-station analytics on Spark.

Raw hourly station files, yearly archives, a landed hourly feed and weather-service
responses become daily station facts (silver) and next-day-rain features (gold).
Gold feeds data-quality profiles, climate summaries joined to crop statistics,
and MLlib classifiers that forecast rain for the next day.

Subpackages:
    functions  column expressions (cell cleaning, dates, encodings, decisions)
    sources    readers and writers (feed, station files, archives, payloads, crops, layers)
    operators  DataFrame -> DataFrame steps (roll-ups, windows, reports, models, merges)
    plans      composed jobs, one function of (spark, root) per published query
    streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
