"""Film-rental warehouse on Spark: source readers, star-schema builds, reports,
stock and balance routines, integrity checks, maintenance jobs and streams."""

__version__ = "0.1.0"
