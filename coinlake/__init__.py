"""coinlake: batch and streaming analytics for a crypto exchange on Apache Spark.

Raw extracts of users, tokens, spot trades and peer-to-peer transfers are cleaned,
modelled as a star schema (dimensions, deduplicated facts, wide detail tables) and
summarised into marts that answer: does trading depend on a few tokens or users,
how do users start and do they stay, and which transfers are suspiciously large.

Every job is written with the DataFrame API so Catalyst plans it and the work is
spread over the cluster; see ``coinlake.plans`` for the named jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
