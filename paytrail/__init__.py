"""paytrail: a Spark-native Bronze/Silver/Gold pipeline for peer-to-peer payments data.

Raw users, transfers and app events ("Bronze") are profiled for anomalies,
cleaned into trusted "Silver" tables by deduplication and referential,
temporal and range rules, and aggregated into "Gold" metrics (volume, daily
active users, average transfer size) and report datasets.  Everything is
expressed with Spark DataFrame operations so that Catalyst plans the scans,
joins and shuffles.
"""

from paytrail.config import PipelineConfig, DEFAULT_CONFIG

__all__ = ["PipelineConfig", "DEFAULT_CONFIG"]
