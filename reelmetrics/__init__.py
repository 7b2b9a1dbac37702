"""reelmetrics: audience analytics for a video-streaming service on Apache Spark.

The package cleans the raw profile, catalogue, playback, advertising, subscription
and support feeds, loads them into an insert-only star schema, derives the KPI
marts, scores churn, detects anomalies, forecasts watch time, raises alerts and
serves report queries.  Everything is expressed as lazy DataFrame plans so that
Catalyst can prune, push down and plan the shuffles; the whole jobs live in
``reelmetrics.plans`` and the event-stream loader in ``reelmetrics.streaming``.
"""

from reelmetrics.session import build_session, ensure_utc, shared_dir

__all__ = ["build_session", "ensure_utc", "shared_dir"]
