"""trafficlens: social-referral traffic reports and listing-effect studies on Spark.

The library turns a web request log into daily counts of visits that social
platforms sent to wiki articles, publishes privacy-filtered day-over-day
reports, and measures what happens to an article after it is first listed in
such a report (edits, reverts, protection changes and watcher growth).

Every operator is a function from DataFrames (or Columns) to a DataFrame (or
Column) built from Spark's own expressions, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
