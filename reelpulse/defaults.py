"""Default parameter values for the ratings pipeline jobs."""

from datetime import timedelta

# City tag for ratings outside all city boundaries.
UNKNOWN_CITY = "Unknown"
# Aggregation window duration, and how long a window accepts late records.
WINDOW = timedelta(minutes=1)
ALLOWED_LATENESS = timedelta(minutes=10)
# A window triggers an alert when its count is strictly greater than this.
ALERT_THRESHOLD = 20
# Warehouse load interval and retention period.
LOAD_PERIOD = timedelta(minutes=15)
RETENTION_DAYS = 30
# Accuracy of city boundaries, in degrees.
BOUNDARY_ACCURACY = 0.0005
