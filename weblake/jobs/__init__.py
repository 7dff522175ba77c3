"""Table-level jobs: functions of a Spark session and the folder holding the lake's tables."""
