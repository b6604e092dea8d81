"""Marker files that signal the arrival of new rides.

A marker is any file under ``markers/new`` in an output folder, identified by its name and modification time.
Rewriting a file therefore creates a new marker. Markers are cleared by writing an acknowledgement file to
``markers/cleared``, so a marker created during retraining is never lost.
"""

from pyspark.sql import SparkSession

from ridecast.functions.times import utc_now
from ridecast.sources import files


class MarkerStore:
    """Store for the new-data markers in an output folder."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark = spark
        self._new = files.child(output_dir, "markers", "new")
        self._cleared = files.child(output_dir, "markers", "cleared")

    def announce(self) -> None:
        """Create a marker named after the current UTC timestamp."""
        files.touch(
            self._spark, files.child(self._new, f"{utc_now():%Y%m%dT%H%M%S.%f}")
        )

    def pending(self) -> list[str]:
        """Return the uncleared markers, oldest first."""
        markers = {
            f"{millis:015d}-{name}"
            for name, millis in files.get_modification_times(
                self._spark, self._new
            ).items()
        }
        return sorted(markers - set(files.list_names(self._spark, self._cleared)))

    def clear(self, marker: str) -> None:
        """Record that a marker's data has been processed."""
        files.touch(self._spark, files.child(self._cleared, marker))
