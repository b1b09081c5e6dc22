"""roostlake: poultry-house telemetry analytics on Spark.

The package turns raw telemetry of many poultry houses ("sites") into
repaired readings, risk scores, ventilation decisions, flock counts,
crowding assessments and device commands.  Every public operator is a
``DataFrame -> DataFrame`` function keyed by ``site_id``; whole jobs live in
``roostlake.plans`` and their streaming twins in ``roostlake.streaming``.
"""

from roostlake.session import checkpoint_root, get_session, scratch_path

__all__ = ["checkpoint_root", "get_session", "scratch_path"]
