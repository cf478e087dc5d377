"""fleetscope: cloud compute inventory, cost and change analytics on Spark.

Hourly listings of VM instances, disks and disk snapshots are stored as
append-only observation logs. The package derives current state, type-2
histories, monthly cost per VM, fleet reports, data-quality checks and an
incremental refresh from those logs, all as Spark DataFrame plans.
"""

__version__ = "0.1.0"
