"""Marketing attribution and channel reporting on Spark DataFrames.

The package credits site visitors to the ad click that brought them (last paid
click, or last click of any kind), attaches the CRM lead that followed, joins
the daily spend of the ad platforms and reports traffic, funnels, time to lead,
cost, profit and return on spend per channel and day. Leads can also be split
over all earlier paid visits (linear, time-decay or position-based credit).

Layout:

* ``sources``    declared schemas, table readers and CSV export
* ``functions``  column expressions: calendar labels, exact rounding
* ``operators``  DataFrame-to-DataFrame building blocks (filters, attribution,
                 touchpoints, multi-touch credit, spend, per-cell metrics,
                 skew handling, ranking)
* ``plans``      the reports and the jobs that run them over a folder of tables
* ``streaming``  Structured Streaming jobs that keep results current
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
