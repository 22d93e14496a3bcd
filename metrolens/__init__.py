"""metrolens: Spark DataFrame operators for taxi-demand marts, forecasts and video detections.

Every operator takes and returns DataFrames and leaves session settings and
writes to the caller. ``metrolens.plans`` composes them into the jobs and
reports that read whole tables from a data folder.
"""

__version__ = "0.1.0"
